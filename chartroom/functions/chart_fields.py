"""Validation and cleaning for the text fields of a downloaded chart file."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    lit,
    replace,
    substring_index,
    when,
)

# Maximum digits per numeric chart field, chosen so that values cannot overflow the stored type.
MAX_DIGITS_BY_FIELD = {
    "rank": 9,
    "peak_rank": 9,
    "previous_rank": 9,
    "weeks_on_chart": 9,
    "days_on_chart": 9,
    "streams": 18,
}


def id_of_uri(uri: Column | str) -> Column:
    """Extract the ID after the last colon, or return the whole string if it has no colon."""
    return substring_index(uri, ":", -1)


def remove_double_quotes(text: Column) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'), lit(""))


def unquoted(text: Column | str) -> Column:
    """Strip leading and trailing single quotes first, then remove all double quotes."""
    return remove_double_quotes(btrim(text, lit("'")))


def invalid_numeric_fields() -> Column:
    """Return the names of numeric fields that hold a non-integer or exceed their digit limit."""
    field_checks = [
        when(~col(name).rlike(rf"\A-?[0-9]{{1,{max_digits}}}\z"), name).otherwise("")
        for name, max_digits in MAX_DIGITS_BY_FIELD.items()
    ]
    return array_remove(array(*field_checks), "")
