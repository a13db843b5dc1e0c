"""The trip warehouse: staging, cleaned trips, dimensions, the fact and the mart.

Layers, each a function from DataFrames to a DataFrame:

* staging types and renames each service's raw rows (``stage_green``,
  ``stage_yellow``, ``stage_fhv``), keeping rows that name a vendor or base;
* ``trips_unioned`` stacks green and yellow on one 20-column shape;
* ``trips_clean`` keys, labels and deduplicates them (one trip per vendor,
  pickup second, pickup zone and service);
* ``dim_zones`` / ``dim_vendors`` are the dimensions, ``fact_trips`` the fact
  with both zone roles and the trip duration;
* ``monthly_zone_revenue`` is the reporting mart.

The whole chain is one lazy plan: scans prune to the columns used, lookups are
broadcast behind a size check, and there are two shuffles (deduplication and
the mart's aggregate), each preceded by a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType

from farebox.functions.casts import MONEY, to_int_from_double, to_money
from farebox.functions.codes import vendor_name
from farebox.functions.keys import surrogate_key
from farebox.functions.time import minutes_crossed, month_first_day
from farebox.operators.dedup import keep_first
from farebox.operators.joins import join_dimension_roles, join_lookup_default
from farebox.sources import tables

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

UNIONED_COLUMNS = [
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "service_type",
]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

CLEAN_COLUMNS = [
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
]

# The fact's declared contract: 27 column names and types, in order.
FACT_CONTRACT = [
    ("trip_id", "string"),
    ("vendor_id", "int"),
    ("service_type", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("pickup_borough", "string"),
    ("pickup_zone", "string"),
    ("dropoff_location_id", "int"),
    ("dropoff_borough", "string"),
    ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "decimal(18,3)"),
    ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"),
    ("fare_amount", "decimal(18,3)"),
    ("extra", "decimal(18,3)"),
    ("mta_tax", "decimal(18,3)"),
    ("tip_amount", "decimal(18,3)"),
    ("tolls_amount", "decimal(18,3)"),
    ("ehail_fee", "decimal(18,3)"),
    ("improvement_surcharge", "decimal(18,3)"),
    ("total_amount", "decimal(18,3)"),
    ("payment_type", "int"),
    ("payment_type_description", "string"),
]
FACT_COLUMNS = [name for name, _ in FACT_CONTRACT]

def revenue_column(measure: str) -> str:
    """Mart column of a summed measure: ``fare_amount`` -> ``revenue_monthly_fare``."""
    return "revenue_monthly_fare" if measure == "fare_amount" else f"revenue_monthly_{measure}"


MART_SUMS = [revenue_column(m) for m in MONEY_COLUMNS]


def as_int(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return to_int_from_double(name)
    if isinstance(dtype, IntegerType):
        return F.col(name)
    return F.col(name).try_cast("int")


def stage_green(raw: DataFrame, extra_money: tuple[str, ...] = ()) -> DataFrame:
    """Typed, renamed green trips; rows without a vendor are dropped. ``extra_money`` as in ``stage_yellow``."""
    r = raw.where(F.col("VendorID").isNotNull())
    return r.select(
        as_int(r, "VendorID").alias("vendor_id"),
        as_int(r, "RatecodeID").alias("rate_code_id"),
        as_int(r, "PULocationID").alias("pickup_location_id"),
        as_int(r, "DOLocationID").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        as_int(r, "passenger_count").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        as_int(r, "trip_type").alias("trip_type"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS],
        as_int(r, "payment_type").alias("payment_type"),
        *[to_money(c).alias(c) for c in extra_money],
    )


def stage_yellow(raw: DataFrame, extra_money: tuple[str, ...] = ()) -> DataFrame:
    """Typed, renamed yellow trips; rows without a vendor are dropped.

    ``extra_money`` names further raw amount columns to carry as
    decimal(18,3) after the staged ones, for sources that gain a column.
    """
    r = raw.where(F.col("VendorID").isNotNull())
    return r.select(
        as_int(r, "VendorID").alias("vendor_id"),
        as_int(r, "RatecodeID").alias("rate_code_id"),
        as_int(r, "PULocationID").alias("pickup_location_id"),
        as_int(r, "DOLocationID").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        as_int(r, "passenger_count").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS if c != "ehail_fee"],
        as_int(r, "payment_type").alias("payment_type"),
        *[to_money(c).alias(c) for c in extra_money],
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Typed, renamed for-hire trips; rows without a dispatching base are dropped.

    Base numbers keep their raw text: blank or lower-case bases still count.
    """
    r = raw.where(F.col("dispatching_base_num").isNotNull())
    return r.select(
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        as_int(r, "PUlocationID").alias("pickup_location_id"),
        as_int(r, "DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("string").alias("sr_flag"),
    )


def trips_unioned(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Green and yellow on one shape; yellow gets trip type 1 and e-hail fee 0.

    Further columns that both have are carried behind the 20 fixed ones, and on
    into the cleaned trips and the fact.
    """
    carried = UNIONED_COLUMNS + [c for c in green_staged.columns if c in yellow_staged.columns and c not in UNIONED_COLUMNS]
    g = green_staged.withColumn("service_type", F.lit("Green"))
    y = yellow_staged.withColumns(
        {
            "trip_type": F.lit(1).cast("int"),
            "ehail_fee": F.lit(0).cast(MONEY),
            "service_type": F.lit("Yellow"),
        }
    )
    return g.select(*carried).unionByName(y.select(*carried))


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Trips with the id made from their key."""
    return trips.withColumn("trip_id", surrogate_key(TRIP_KEY, [None, trips.schema["pickup_datetime"].dataType, None, None]))


def unique_trips(unioned: DataFrame, by_id: bool = False) -> DataFrame:
    """One row per vendor, pickup second, pickup zone and service.

    The kept row has the earliest dropoff (NULLs last), then the smallest of
    the remaining columns in order; exact repeats collapse. With ``by_id`` the
    rows are compared by ``trip_id``, which they then have: the shuffle is a
    little wider, but a join on the id needs no further one.
    """
    rows, key = (with_trip_id(unioned), ["trip_id"]) if by_id else (unioned, TRIP_KEY)
    return keep_first(rows, key, [("dropoff_datetime", "asc")])


def trips_clean(unioned: DataFrame, payment_types: DataFrame, by_id: bool = False) -> DataFrame:
    """The unique trips (see ``unique_trips``), keyed and labelled."""
    return labelled_trips(unique_trips(unioned, by_id), payment_types)


def labelled_trips(kept: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Unique trips with their id and payment description.

    A NULL payment code becomes 0 and every code gets its description,
    ``Unknown`` if none.
    """
    keyed = kept if "trip_id" in kept.columns else with_trip_id(kept)
    labelled = join_lookup_default(
        keyed,
        payment_types,
        fact_key="payment_type",
        dim_key="payment_type",
        label_col="description",
        out_label="payment_type_description",
    )
    return labelled.select(*CLEAN_COLUMNS, *[c for c in kept.columns if c not in {*UNIONED_COLUMNS, "trip_id"}])


def dim_zones(zones_raw: DataFrame) -> DataFrame:
    """The zone lookup as a dimension; names are kept exactly, repeats included."""
    return zones_raw.select(
        F.col("locationid").cast("int").alias("location_id"),
        F.col("borough"),
        F.col("zone"),
        F.col("service_zone"),
    )


def fact_trips(clean: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Cleaned trips with pickup and dropoff zones and the duration in minutes.

    Zones are attached with left joins, so a trip with an unknown zone keeps
    NULL zone columns and is never dropped.
    """
    joined = join_dimension_roles(
        clean,
        zones_dim,
        dim_key="location_id",
        roles={"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
        columns=["borough", "zone"],
        how="left",
    )
    with_duration = joined.withColumn(
        "trip_duration_minutes", minutes_crossed("pickup_datetime", "dropoff_datetime")
    )
    return with_duration.select(*FACT_COLUMNS, *[c for c in clean.columns if c not in CLEAN_COLUMNS])


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors present in the fact with their company names."""
    return fact.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, trips and averages per pickup zone name, month and service.

    Ids sharing a zone name merge; a trip without a zone counts under
    ``Unknown Zone``. Sums stay decimal; averages are the exact decimal (or
    integer) sum divided by the count of non-NULL values.
    """
    keyed = fact.select(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_first_day("pickup_datetime").alias("revenue_month"),
        "service_type",
        *MONEY_COLUMNS,
        "passenger_count",
        "trip_distance",
    )
    sums = [F.sum(m).cast("decimal(38,3)").alias(revenue_column(m)) for m in MONEY_COLUMNS]
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        *sums,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        (F.sum("passenger_count").cast("double") / F.count("passenger_count")).alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    )


# ---------------------------------------------------------------------------
# Jobs over a warehouse folder of raw tables.


def _raw_fact_inputs(spark: SparkSession, root: str):
    return tables.green(spark, root), tables.yellow(spark, root)


def build_clean(
    spark: SparkSession, root: str, green_raw: DataFrame | None = None, yellow_raw: DataFrame | None = None, by_id: bool = False
) -> DataFrame:
    g, y = _raw_fact_inputs(spark, root)
    g = green_raw if green_raw is not None else g
    y = yellow_raw if yellow_raw is not None else y
    return trips_clean(trips_unioned(stage_green(g), stage_yellow(y)), tables.payment_types(spark, root), by_id)


def build_fact(
    spark: SparkSession, root: str, green_raw: DataFrame | None = None, yellow_raw: DataFrame | None = None, by_id: bool = False
) -> DataFrame:
    clean = build_clean(spark, root, green_raw, yellow_raw, by_id)
    return fact_trips(clean, dim_zones(tables.zones(spark, root)))


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips of a warehouse folder."""
    return stage_green(tables.green(spark, root))


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips of a warehouse folder."""
    return stage_yellow(tables.yellow(spark, root))


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips of a warehouse folder."""
    return stage_fhv(tables.fhv(spark, root))


def trips_unioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow staged trips stacked and tagged by service."""
    g, y = _raw_fact_inputs(spark, root)
    return trips_unioned(stage_green(g), stage_yellow(y))


def trips_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, labelled, deduplicated trips."""
    return build_clean(spark, root)


def dim_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension."""
    return dim_zones(tables.zones(spark, root))


def dim_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendors of the trip fact with their names."""
    return dim_vendors(build_fact(spark, root))


def fact_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact over all raw green and yellow trips."""
    return build_fact(spark, root)


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly zone revenue mart over all raw green and yellow trips."""
    return monthly_zone_revenue(build_fact(spark, root))


def mart_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the monthly zone revenue mart."""
    return monthly_zone_revenue_job(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def fhv_staged_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of staged for-hire trips (those naming a dispatching base)."""
    return stage_fhv_trips(spark, root).agg(F.count(F.lit(1)).alias("trips"))


def best_revenue_zone(spark: SparkSession, root: str, service: str = "Green", year: int = 2024) -> DataFrame:
    """The pickup zone with the most revenue for one service in one year."""
    mart = monthly_zone_revenue_job(spark, root)
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    per_zone = (
        mart.where((F.col("service_type") == service) & (F.col("revenue_month") >= start) & (F.col("revenue_month") < end))
        .groupBy("pickup_zone")
        .agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue"))
    )
    return per_zone.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()).limit(1)


def service_month_trips(spark: SparkSession, root: str, service: str = "Green", month: str = "2024-10") -> DataFrame:
    """Total trips of one service in one month, from the mart (0 if none)."""
    mart = monthly_zone_revenue_job(spark, root)
    first_day = F.lit(f"{month}-01").cast("date")
    picked = mart.where((F.col("service_type") == service) & (F.col("revenue_month") == first_day))
    return picked.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trips"))


def monthly_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each row of the monthly report beside the same row when its month was first closed.

    A month closes with the files of that month and earlier ones. All rows of a
    trip share its pickup month, so leaving out rows delivered after it gives
    every month's closed report at once.
    """

    def closed(raw: DataFrame, pickup: str) -> DataFrame:
        delivered = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
        return raw.where(delivered <= F.substring(F.col(pickup).cast("string"), 1, 7))

    green, yellow = _raw_fact_inputs(spark, root)
    first = monthly_zone_revenue(build_fact(spark, root, closed(green, "lpep_pickup_datetime"), closed(yellow, "tpep_pickup_datetime")))
    keys, total = ["pickup_zone", "revenue_month", "service_type"], "revenue_monthly_total_amount"
    before = first.select(*keys, F.col("total_monthly_trips").alias("closed_trips"), F.col(total).alias("closed_revenue"))
    both = monthly_zone_revenue_job(spark, root).join(before, keys, "left")
    change = F.coalesce(total, F.lit(0)) - F.coalesce("closed_revenue", F.lit(0))
    return both.select(
        *keys,
        F.coalesce("closed_trips", F.lit(0)).alias("closed_trips"),
        F.col("total_monthly_trips").alias("current_trips"),
        "closed_revenue",
        F.col(total).alias("current_revenue"),
        change.cast("decimal(38,3)").alias("revenue_change"),
    )
