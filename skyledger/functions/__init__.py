"""Column-level rules shared by every layer: typing, date parsing, names, messages."""

from skyledger.functions.times import moment
from skyledger.functions.rules import (
    DATE_FORMATS, age_accepted, typed_age, lenient_date, full_name, silver_status_message,
)
