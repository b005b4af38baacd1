"""The customers' JSON preferences: edits, a text index and typed columns; and names by city as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expr import conform
from tillroll.functions.json_text import edit_object, json_object, text_values, typed_field
from tillroll.session import new_run_path
from tillroll.sources.tables import RetailTables

UPDATE_PREFERENCES_COLUMNS = "customer_id long, preferences string, changed boolean"


def update_preferences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write customers with their preferences brought to the next version.

    Every object gets 500 loyalty points and, if it has none, a referral code; a newsletter
    choice is reset, the address book goes, and preferred categories gain a first and
    a last one. Preferences that are no JSON object stay as they are.
    """
    t = RetailTables(spark, root)
    new = edit_object(
        "preferences",
        put={"loyalty_points": "500"},
        default={"referral_code": '"REF001"'},
        replace={"newsletter": "false"},
        remove=["address_book"],
        extend={"preferred_categories": ("0", "5")},
    )
    target = out_dir or new_run_path(spark, "update_preferences")
    edited = t.customers.withColumn("_new", new)
    edited = edited.withColumn("changed", F.col("_new").isNotNull()).withColumn("preferences", F.coalesce("_new", "preferences"))
    edited.select(*t.customers.columns, "changed").write.partitionBy("changed").parquet(f"{target}/customers")
    return conform(spark.read.parquet(f"{target}/customers"), UPDATE_PREFERENCES_COLUMNS)


PREFERENCES_TEXT_INDEX_COLUMNS = "customer_id long, path string, value string"


def preferences_text_index(spark: SparkSession, root: str) -> DataFrame:
    """Every text value in the customers' preferences, at any depth, with its path."""
    t = RetailTables(spark, root)
    found = t.customers.where("preferences is not null").select("customer_id", F.explode(text_values("preferences")).alias("text"))
    return conform(found.select("customer_id", "text.path", "text.value"), PREFERENCES_TEXT_INDEX_COLUMNS)


TYPED_PREFERENCES_COLUMNS = (
    "customer_id long, newsletter_opt_in boolean, theme string, language string, email_notifications boolean, sms_notifications boolean"
)


def typed_preferences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write customers with their main preferences as typed columns, and return those.

    Filters on the returned columns reach the Parquet files; the JSON is only read
    once, here. A field that is absent or of another type is null.
    """
    t = RetailTables(spark, root)
    v = json_object("preferences")
    columns = {
        "newsletter_opt_in": typed_field(v, "$.newsletter", "boolean"),
        "theme": typed_field(v, "$.settings.theme", "string"),
        "language": typed_field(v, "$.settings.language", "string"),
        "email_notifications": typed_field(v, "$.settings.notifications.email", "boolean"),
        "sms_notifications": typed_field(v, "$.settings.notifications.sms", "boolean"),
    }
    target = out_dir or new_run_path(spark, "typed_preferences")
    t.customers.withColumns(columns).write.parquet(f"{target}/customers")
    return conform(spark.read.parquet(f"{target}/customers"), TYPED_PREFERENCES_COLUMNS)


CITY_CUSTOMER_INDEX_COLUMNS = "city string, customers long, customers_by_id string"
#: Customers of a city whose fields are joined in one task at first.
_PART = 10_000


def city_customer_index(spark: SparkSession, root: str) -> DataFrame:
    """One JSON object per city with its customers' names by id.

    Fields are joined for parts of a city first, spread by a hash of the id, and the
    parts then make up the object, so no task sorts or collects a city's rows.
    """
    t = RetailTables(spark, root)
    one = F.to_json(F.create_map(F.col("customer_id").cast("string"), F.col("name")))
    fields = t.customers.select("city", F.substring(one, F.lit(2), F.length(one) - 2).alias("field"), "customer_id")
    parts = max(1, t.customers.count() // _PART)
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts))
    joined = fields.groupBy("city", part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.listagg("field", F.lit(",")).alias("fields"))
    out = joined.groupBy("city").agg(
        F.sum("n").alias("customers"), F.concat(F.lit("{"), F.listagg("fields", F.lit(",")), F.lit("}")).alias("customers_by_id")
    )
    return conform(out, CITY_CUSTOMER_INDEX_COLUMNS)
