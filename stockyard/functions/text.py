"""Text cleaning of the listing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing sector or industry in the listing files (compared exactly).
MISSING_LABELS = ("", "N/A")

# Labels written for a missing classification in the ticker-year hand-off file.
NO_INDUSTRY_LABEL = "Industry:None"
NO_SECTOR_LABEL = "Sector:None"


def clean_name(name: Column) -> Column:
    """Replace every HTML apostrophe entity ``&#39;`` by an apostrophe; other entities stay."""
    return F.replace(name, F.lit("&#39;"), F.lit("'"))


def missing_to_null(label: Column) -> Column:
    """NULL for a missing classification (NULL, empty or exactly ``N/A``), else unchanged."""
    return F.when(~label.isin(*MISSING_LABELS), label)
