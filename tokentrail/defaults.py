"""Default dates and token id for the predefined queries.

The dates are fixed rather than read from the system clock, so query results are reproducible.
"""

from datetime import UTC, date, datetime

# As-of timestamps for reports on the stored sales and on the raw files.
STORE_AS_OF = datetime(2024, 12, 21, tzinfo=UTC)
RAW_AS_OF = datetime(2025, 2, 20, tzinfo=UTC)
FEATURED_TOKEN = 42

# Initial load cutoffs; data that arrived later is merged in incrementally.
FIRST_METADATA_BUILD = datetime(2024, 12, 21, tzinfo=UTC)
FIRST_STAR_BUILD = datetime(2025, 2, 1, tzinfo=UTC)

# Start of each model's prediction period; it trains only on data available by that cutoff.
PRICE_FROM = datetime(2024, 11, 21, tzinfo=UTC)
FLIPS_FROM = datetime(2024, 9, 1, tzinfo=UTC)
FORECAST_FROM = date(2024, 12, 7)
