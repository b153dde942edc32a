"""Declared schemas of the input tables and of the sensor message payload.

Timestamps are timezone-naive and hold UTC, so that no result depends on the session's time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


THEFT_REPORT_SCHEMA = _schema(
    departamento=StringType(),
    municipio=StringType(),
    fecha_hecho=StringType(),
    hora_hecho=StringType(),
    genero=StringType(),
    grupo_etario=StringType(),
    arma_medio=StringType(),
    zona=StringType(),
    cantidad=IntegerType(),
)

CSV_FILE_SCHEMA = _schema(
    file_id=LongType(), file_name=StringType(), received_at=TimestampNTZType()
)

CSV_LINE_SCHEMA = _schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

MUNICIPALITY_SCHEMA = _schema(
    municipio_id=LongType(),
    departamento=StringType(),
    municipio=StringType(),
    poblacion=LongType(),
    latitud=DoubleType(),
    longitud=DoubleType(),
)

SENSOR_READING_SCHEMA = _schema(
    sensor_id=LongType(),
    event_epoch=LongType(),
    event_datetime=StringType(),
    departamento=StringType(),
    municipio=StringType(),
    tipo_evento=StringType(),
    zona=StringType(),
    latitud=DoubleType(),
    longitud=DoubleType(),
    nivel_riesgo=StringType(),
    temperatura=DoubleType(),
    humedad=DoubleType(),
)

SENSOR_REPAIR_SCHEMA = _schema(
    repair_id=LongType(),
    sensor_id=LongType(),
    fault=StringType(),
    fault_from=TimestampNTZType(),
    fault_until=TimestampNTZType(),
)

MESSAGE_SCHEMA = _schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    kafka_timestamp=TimestampNTZType(),
)

# The fields of a sensor message's JSON payload, in serialization order.
SENSOR_PAYLOAD_SCHEMA = _schema(
    sensor_id=IntegerType(),
    timestamp=LongType(),
    datetime=StringType(),
    departamento=StringType(),
    municipio=StringType(),
    tipo_evento=StringType(),
    zona=StringType(),
    latitud=FloatType(),
    longitud=FloatType(),
    nivel_riesgo=StringType(),
    temperatura=FloatType(),
    humedad=FloatType(),
)

TABLE_SCHEMAS = {
    "theft_reports": THEFT_REPORT_SCHEMA,
    "theft_csv_files": CSV_FILE_SCHEMA,
    "theft_csv_lines": CSV_LINE_SCHEMA,
    "municipalities": MUNICIPALITY_SCHEMA,
    "sensor_readings": SENSOR_READING_SCHEMA,
    "sensor_repairs": SENSOR_REPAIR_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
}
