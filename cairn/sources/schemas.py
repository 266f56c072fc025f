"""Declared schemas of the input tables.

Reading with a declared schema keeps types fixed whatever the files hold and
skips inference; the same schemas serve the CSV reader.
"""

SCHEMAS = {
    "actor_films": (
        "actor string, actorid string, year int, film string, votes int, "
        "rating float, filmid string"
    ),
    "game_details": (
        "game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, "
        "player_name string, start_position string, comment string, min string, "
        "fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, reb int, ast int, "
        "stl int, blk int, pts int, plus_minus int"
    ),
    "web_events": (
        "url string, referrer string, user_id bigint, device_id bigint, host string, "
        "event_time timestamp_ntz"
    ),
    "devices": (
        "device_id bigint, browser_type string, browser_version_major int, "
        "os_type string, device_type string"
    ),
    "web_arrivals": (
        "received_at timestamp_ntz, user_id bigint, device_id bigint, host string, "
        "event_time timestamp_ntz"
    ),
    "matches": (
        "match_id string, mapid string, is_team_game boolean, playlist_id string, "
        "game_variant_id string, is_match_over boolean, completion_date timestamp_ntz, "
        "match_duration string, game_mode string, map_variant_id string"
    ),
    "match_details": (
        "match_id string, player_gamertag string, spartan_rank int, "
        "player_total_kills bigint, player_total_deaths bigint, "
        "player_total_assists bigint, did_win boolean, team_id bigint"
    ),
    "medals_matches_players": (
        "match_id string, player_gamertag string, medal_id bigint, count bigint"
    ),
    "medals": (
        "medal_id bigint, name string, classification string, difficulty int, "
        "description string"
    ),
    "maps": "mapid string, name string, description string",
}
