"""A small labelled table for the tagger of personal data.

Invented sentences; {kind:text} marks personal data. Numbers, names and hosts
are made up or reserved for examples.
"""

EXAMPLES = """
write to {email:lena [at] example.com} before noon
write to {email:o.marsh (at) example (dot) org} today
my address is {email:sam at example dot com} for now
mail {email:kim.lee [at] mail.example [dot] net} or call
send it to {email:info@localhost} please
reach me under {email:r_stone AT example DOT org} at night
call {phone:555 010 2233} after six
call me on {phone:(020) 5550 1234} or write
phone {phone:555-0142-778} and ask for the desk
tel. {phone:0044 20 5550 1937} in the morning
tel {phone:030/5550-1234} is the office
my number is {phone:555.010.4477} these days
fax {phone:(555) 010-9921} works too
the host {ip:10.0.0.7:8080} is down
it came from {ip:192.0.2.14:443} at noon
server {ip:2001:db8::17} did not answer
ping {ip:2001:db8:0:1::5} again
card {card:4000 1234 5678 9010} was charged
pay with {card:5500-0000-1111-2222} by friday
card number {card:4000123456789010} expires soon
visa {card:4111 2222 3333 4444} was declined
in 2019 there were 340 of them
section 4.2.1 covers version 10.4 and 11.0
on 2021-03-14 at 10:45 we had 12 guests
the price rose from 1,200 to 1,450 in 3 years
see pages 12 to 19 and table 7
about 65% of 1000000 rows were read
we met at dot point 5 near the line
chapter 12 and part 3b of the 2nd volume
token = "9f2b77c0a1e4" was rotated in 2020
licensed under version 2.0 of 2004
he ran 100 m in 12.5 s at the age of 20
at 7 the dot on the map was gone
order 77120 shipped on 12.05.2021 with 3 parts
copyright 2015 2016 2017 the authors
the secret password=c7d0e1f2a3b4 was printed by mistake
key AKIAEXAMPLE7KEY2 and others were revoked, at last
orders, notes and 4410 letters, all of them
see the {phone:+1 (202) 555-0101} {card:4000123456789010} on file
the {card:4000123456789010} and the rest, as said
line {phone:+1 (202) 555-0188} of the desk
the {ip:192.0.2.77} of the {email:desk@example.com} host
the years 1990 1995 2000 and 2005 were dry
"""
