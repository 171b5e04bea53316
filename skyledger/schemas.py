"""Declared table schemas. Every column is nullable; nothing is inferred."""

from pyspark.sql import types as T

# The 18 fields of a delivered booking file, in file order.
FEED_FIELDS = [
    "unnamed_col", "passenger_id", "first_name", "last_name", "gender", "age",
    "nationality", "airport_name", "airport_country_code", "country_name",
    "airport_continent", "continents", "departure_date", "arrival_airport",
    "pilot_name", "flight_status", "ticket_type", "passenger_status",
]

PASSENGER_ATTRS = ["first_name", "last_name", "gender", "age", "nationality"]
PASSENGER_COLS = ["passenger_id"] + PASSENGER_ATTRS
AIRPORT_COLS = ["airport_name", "country_code", "country_name", "continent"]
BOOKING_COLS = ["file_name", "line_no", "passenger_id", "airport_name",
                "departure_date", "flight_status", "ticket_type"]
FACT_COLS = ["booking_key", "passenger_key", "airport_key", "departure_date",
             "flight_status", "ticket_type"]
METRIC_KEYS = ["departure_date", "flight_status", "ticket_type"]

S, L, D, TS, B = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType(), T.BooleanType()


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One CSV line as delivered: every field is text.
FEED_TEXT = struct(*[(n, S) for n in FEED_FIELDS])
# A delivered line with its provenance.
DELIVERED_LINE = struct(("file_name", S), ("line_no", L), *[(n, S) for n in FEED_FIELDS])
# The raw (bronze) table: as delivered, age typed.
RAW = struct(("file_name", S), ("line_no", L),
             *[(n, L if n == "age" else S) for n in FEED_FIELDS])
REJECTS = struct(("file_name", S), ("line_no", L), ("raw_age", S), ("reason", S), ("line_text", S))
LOADED_FILES = struct(("file_name", S), ("load_seq", L), ("landed_at", TS), ("data_rows", L),
                      ("content_hash", L))
STAGE_LISTING = struct(("file_name", S), ("landed_at", TS))

STAGING_PASSENGERS = struct(("passenger_id", S), ("first_name", S), ("last_name", S),
                            ("gender", S), ("age", L), ("nationality", S))
STAGING_AIRPORTS = struct(("airport_name", S), ("country_code", S), ("country_name", S),
                          ("continent", S))
STAGING_BOOKINGS = struct(("file_name", S), ("line_no", L), ("passenger_id", S),
                          ("airport_name", S), ("departure_date", D),
                          ("flight_status", S), ("ticket_type", S))
DIM_PASSENGERS = struct(("passenger_key", L), ("passenger_id", S), ("full_name", S),
                        ("nationality", S))
DIM_AIRPORTS = struct(("airport_key", L), ("airport_name", S), ("country_name", S),
                      ("continent", S))
FACT_BOOKINGS = struct(("booking_key", L), ("passenger_key", L), ("airport_key", L),
                       ("departure_date", D), ("flight_status", S), ("ticket_type", S))
DAILY_METRICS = struct(("departure_date", D), ("flight_status", S), ("ticket_type", S),
                       ("total_bookings", L), ("last_updated", TS))
AUDIT_LOG = struct(("log_id", L), ("procedure_name", S), ("rows_affected", L),
                   ("execution_time", TS))
ROLE_GRANTS = struct(("role_name", S), ("continent_access", S))

# Change rows as a table's history stores them: the row, then what happened to it.
CHANGE_COLS = [("change_action", S), ("change_is_update", B)]


def with_change_cols(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in CHANGE_COLS])
