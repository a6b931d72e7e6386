"""Default dates for the queries that run against a lake folder.

No job reads the system clock. Results depend only on the input tables and the date parameter, so
every run is reproducible.
"""

from datetime import date

# The date through which the stored tables are loaded; trailing windows end here.
AS_OF = date(2023, 6, 30)

# The catalog run that replaces the album, track and audio tables.
CATALOG_RUN_DATE = date(2023, 7, 8)

# The Sunday on which the weekly refresh publishes the July charts.
REFRESH_AS_OF = date(2023, 7, 30)

# The Sunday after the last chart download, on which the whole lake is brought up to date.
FULL_RUN_AS_OF = date(2023, 8, 6)

# Train/test split dates: models train on earlier chart rows and are tested on the rest.
FORECAST_TEST_FROM = date(2023, 5, 4)
RECOMMENDATION_TEST_FROM = date(2023, 6, 1)
