"""Column expressions for report labels, ids and normalized names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, AgeBands

ALL = "ALL"


def smoking_status(is_smoker: Column) -> Column:
    """Map the smoker flag to ``Smoker`` or ``Non-Smoker``."""
    return F.when(is_smoker, "Smoker").otherwise("Non-Smoker")


def age_band(age: Column, bands: AgeBands = DEFAULT_BANDS) -> Column:
    """Return the label of the first band that contains the age, such as ``20-34``."""
    label = F.lit(bands.other)
    for min_age, max_age in reversed(bands.ranges):
        label = F.when(age.between(min_age, max_age), f"{min_age}-{max_age}").otherwise(
            label
        )
    return label


def or_all(dimension: str) -> Column:
    """Replace nulls in a cube or rollup dimension with ``ALL`` to label subtotal rows."""
    return F.coalesce(dimension, F.lit(ALL)).alias(dimension)


def format_id(prefix: str, number: Column) -> Column:
    """Build an id such as ``POL-1001``, without zero-padding."""
    return F.concat(F.lit(f"{prefix}-"), number.cast("string"))


def id_number(prefix: str, identifier: Column | str) -> Column:
    """Extract the number from an id built by ``format_id``; return null for other strings."""
    return F.regexp_extract(
        identifier, rf"\A\Q{prefix}\E-([0-9]{{1,18}})\z", 1
    ).try_cast("bigint")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim and collapse its spaces, keeping accents and other whitespace."""
    trimmed = F.trim(name)
    collapsed = F.when(trimmed.contains("  "), F.regexp_replace(trimmed, " +", " "))
    return F.lower(collapsed.otherwise(trimmed))
