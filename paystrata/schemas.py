"""Schemas for the payment record, input tables and derived entities."""

from pyspark.sql.types import StringType, StructField, StructType

# The eleven fields of a payment record, in CSV column order.
RECORD_FIELDS = (
    "fecha",  # payment timestamp
    "c1",  # channel
    "importe",  # amount; negative for a refund
    "tarjeta",  # card company
    "nombre",  # client name
    "ciudad",  # city of the terminal
    "cuentacorriente",  # account
    "c7",  # free-text note
    "latitud",
    "longitud",
    "descripcion",  # payment description
)
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in RECORD_FIELDS])

# Fields that remain strings in a typed payment.
TEXT_FIELDS = (
    "c1",
    "tarjeta",
    "nombre",
    "ciudad",
    "cuentacorriente",
    "c7",
    "descripcion",
)

POSITION_COLUMNS = ("latitud", "longitud")

# Chronological sort key for an account's archived payments.
PAYMENT_ORDER = ("fecha", "payment_id")

# Columns that uniquely identify a message within a topic.
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

TABLE_SCHEMAS = {
    "card_payments": f"payment_id bigint, {', '.join(f'{name} string' for name in RECORD_FIELDS)}",
    "payment_lines": "line_id bigint, file_name string, line_text string",
    "payment_messages": (
        "msg_offset bigint, msg_partition bigint, received_at timestamp_ntz, msg_value string"
    ),
    "account_holders": (
        "holder_id bigint, nombre string, cuentacorriente string, balance double,"
        " tarjeta string, ciudad string"
    ),
    "geocode_replies": (
        "latitud double, longitud double, fetched_at timestamp_ntz, reply_json string"
    ),
    "country_boxes": (
        "box_id bigint, pais string, lat_min double, lat_max double, lon_min double,"
        " lon_max double, outline array<struct<lat: double, lon: double>>"
    ),
    "known_places": "place_id bigint, latitud double, longitud double, ciudad string, pais string",
}

DEAD_LETTER_SCHEMA = f"{TABLE_SCHEMAS['payment_messages']}, verdict string"

CLIENT_SCHEMA = (
    "id bigint, nombre string, cuentacorriente string, balance double, tarjeta string,"
    " ciudad string"
)
TRANSACTION_SCHEMA = (
    "id bigint, importe decimal(11,2), descripcion string, categoria string, tarjeta string,"
    " ciudad string, fecha timestamp_ntz"
)
LOCATION_SCHEMA = (
    "id bigint, latitud double, longitud double, ciudad string, pais string"
)
