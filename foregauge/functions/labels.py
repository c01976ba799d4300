"""Dashboard labels and raw archive file names."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from foregauge.functions.clock import format_stamp, parse_stamp

NO_DATA = "No data available"

# The two layouts that collectors write. The "weahter" typo is kept to match existing archives.
FLAT_FILE_NAME = "raw_weahter_%s.json"
FLAT_PATH_PATTERN = r"raw_weahter_(\d{4}-\d\d-\d\d_\d\d-\d\d)\.json\z"
DATED_PATH_PATTERN = r"(\d{4}/\d\d/\d\d)/weather_(\d\d-\d\d)\.json\.gz\z"


def city_title(city_name: Column) -> Column:
    return F.upper(city_name)


def lead_label(lead_time: Column) -> Column:
    return F.concat(
        F.lit("Forecast error with "), lead_time.cast("string"), F.lit("h lead time")
    )


def error_text(error: Column) -> Column:
    """Format an error with one decimal place and its unit, rounding half to even.

    The value is first rounded to nine decimals, so summation order cannot affect how ties round.
    """
    tenths = F.rint(F.rint(error * 1e9) / 1e8).try_cast("long")
    formatted = (tenths * F.lit(Decimal("0.1"))).cast("string")
    return F.coalesce(F.concat(formatted, F.lit("°C")), F.lit(NO_DATA))


def archive_file_name(fetch_time: Column) -> Column:
    return F.format_string(FLAT_FILE_NAME, format_stamp(fetch_time))


def fetch_time_in_path(path: Column) -> Column:
    """Extract the fetch time from an archive path in either layout, or null if unrecognised."""
    flat_stamp = F.regexp_extract(path, FLAT_PATH_PATTERN, 1)
    dated_stamp = F.concat_ws(
        "_",
        F.translate(F.regexp_extract(path, DATED_PATH_PATTERN, 1), "/", "-"),
        F.regexp_extract(path, DATED_PATH_PATTERN, 2),
    )
    return F.coalesce(parse_stamp(flat_stamp), parse_stamp(dated_stamp))
