"""DataFrame -> DataFrame operators, grouped by modelling task."""
