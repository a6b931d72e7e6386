"""DuckDB SQL fragments that implement the column functions independently of Spark."""

FEATURE_NAMES = (
    "acousticness danceability energy liveness loudness speechiness tempo valence"
)

SCALED_FEATURES = """acousticness, danceability, energy, liveness, loudness / -8 AS loudness,
    speechiness, tempo / 130 AS tempo, valence"""

PRIMARY_ARTISTS = """(
    SELECT id AS track_id, artists[1].id AS artist_id FROM track_data
    WHERE artists[1].id IS NOT NULL
)"""

ARTIST_NAMES = (
    "(SELECT id AS artist_id, min(name) AS artist_name FROM artist_data GROUP BY id)"
)

CREDITED_NAMES = (
    "list_filter(list_distinct(string_split(artist_names, ', ')), lambda n: n <> '')"
)

_WHITESPACE = r"\x09-\x0d\x1c-\x20\x{85}\pZ"


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format the template with each audio feature name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in FEATURE_NAMES.split())


def total(value: str) -> str:
    """Build SQL for a 64-bit sum that is 0 for empty or all-null input."""
    return f"coalesce(sum({value}), 0)::BIGINT"


def utc_time(epoch_seconds: str) -> str:
    """Build SQL that converts epoch seconds to a timestamp without time zone."""
    return f"make_timestamp({epoch_seconds} * 1000000)"


def clean_text(text: str) -> str:
    """Build SQL that removes URLs, then removes symbols, then replaces newlines with spaces."""
    without_urls = f"regexp_replace({text}, 'https?://[!$-_a-z]+', '', 'g')"
    without_symbols = (
        rf"regexp_replace({without_urls}, '[^\pL\pN_{_WHITESPACE}]', '', 'g')"
    )
    return f"replace({without_symbols}, chr(10), ' ')"


def words(text: str) -> str:
    """Build SQL that splits the cleaned text into a list of lowercase words."""
    return f"regexp_extract_all(lower({clean_text(text)}), '[^{_WHITESPACE}]+')"


def space_padded_words(text: str) -> str:
    """Build SQL that joins the lowercase alphanumeric tokens with a space before and after each."""
    return rf"(' ' || lower(array_to_string(regexp_extract_all({text}, '[\pL\pN]+'), ' ')) || ' ')"
