"""Input and output schemas of the contact-centre tables.

All fields are nullable.  Timestamps are UTC instants (``TIMESTAMP``).
"""

from pyspark.sql.types import (DataType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: The seven columns of an interaction as delivered in CSV.
INTERACTION_CSV_SCHEMA = _struct(
    ("interaction_id", StringType()),
    ("agent_id", StringType()),
    ("customer_id", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("issue_type", StringType()),
    ("resolution", StringType()),
)

#: Landed interactions: the CSV columns plus the landing batch and time.
INTERACTIONS_SCHEMA = StructType(INTERACTION_CSV_SCHEMA.fields + [
    StructField("batch_id", LongType(), True),
    StructField("ingested_at", TimestampType(), True),
])

AGENTS_SCHEMA = _struct(
    ("agent_id", StringType()),
    ("name", StringType()),
    ("team", StringType()),
    ("hire_date", TimestampType()),
)

SUPERVISORS_SCHEMA = _struct(
    ("supervisor_id", StringType()),
    ("name", StringType()),
    ("team", StringType()),
    ("hire_date", TimestampType()),
)

PUBLISH_LOG_SCHEMA = _struct(
    ("interaction_id", StringType()),
    ("agent_id", StringType()),
    ("team", StringType()),
    ("end_time", TimestampType()),
    ("batch_id", LongType()),
    ("ingested_at", TimestampType()),
    ("batch_started_at", TimestampType()),
    ("published_at", TimestampType()),
)


def with_fields(schema: StructType, **kinds: DataType) -> StructType:
    """``schema`` and some more columns after it."""
    return StructType(schema.fields + [StructField(name, kind, True) for name, kind in kinds.items()])


def ddl(schema: StructType) -> str:
    """DDL text (``name TYPE, ...``) of a flat schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


INTERACTION_COLUMNS = [f.name for f in INTERACTION_CSV_SCHEMA.fields]
INTERACTION_ALL_COLUMNS = [f.name for f in INTERACTIONS_SCHEMA.fields]

#: The enriched interaction table: interaction, agent and supervisor columns
#: plus the derived duration (minutes) and resolution status.
ENRICHED_SCHEMA = StructType(INTERACTION_CSV_SCHEMA.fields + [
    StructField("agent_name", StringType(), True),
    StructField("team", StringType(), True),
    StructField("supervisor_id", StringType(), True),
    StructField("supervisor_name", StringType(), True),
    StructField("hire_date", TimestampType(), True),
    StructField("interaction_duration", DoubleType(), True),
    StructField("resolution_status", StringType(), True),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

#: KPI columns shared by every per-group report.
KPI_COLUMNS = ["num_interactions", "avg_interaction_duration",
               "resolved_interactions", "total_interactions", "resolution_rate"]

AGENT_KPIS_SCHEMA = StructType([
    StructField("agent_id", StringType(), True),
    StructField("num_interactions", LongType(), True),
    StructField("avg_interaction_duration", DoubleType(), True),
    StructField("resolved_interactions", LongType(), True),
    StructField("total_interactions", LongType(), True),
    StructField("resolution_rate", DoubleType(), True),
])

AGENT_KPIS_BY_TEAM_SCHEMA = StructType(
    AGENT_KPIS_SCHEMA.fields[:1] + [StructField("team", StringType(), True)]
    + AGENT_KPIS_SCHEMA.fields[1:])

#: What the KPIs of a team are made of.
TEAM_TOTALS_SCHEMA = _struct(("team", StringType()), ("interactions", LongType()), ("timed", LongType()),
                             ("seconds", LongType()), ("resolved", LongType()))

#: What latency and freshness per landing batch and team are made of, in microseconds.
LATENCY_SUMS_SCHEMA = _struct(
    ("batch_id", LongType()), ("team", StringType()), ("published_rows", LongType()), ("timed_rows", LongType()),
    ("latency", DecimalType(38, 0)), ("max_latency", LongType()),
    ("freshness", DecimalType(38, 0)), ("max_freshness", LongType()))

#: How complete and consistent each landing batch is.
INTEGRITY_SCHEMA = _struct(
    ("batch_id", LongType()), ("raw_rows", LongType()), ("complete_pct", DoubleType()), ("consistent_pct", DoubleType()))

TEAM_KPIS_SCHEMA = StructType(
    [StructField("team", StringType(), True)] + AGENT_KPIS_SCHEMA.fields[1:])
