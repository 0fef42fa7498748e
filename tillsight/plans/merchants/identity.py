"""Point-in-time merchant names and entity resolution for names that change or are reused across ids."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    translate,
    trim,
    when,
)

from tillsight.functions.labels import name_or_id
from tillsight.operators.as_of import coarsen_timestamps, join_totals_as_of
from tillsight.operators.components import connected_components
from tillsight.operators.joins import join_lookup
from tillsight.operators.totals import merge_totals, aggregate_sales
from tillsight.plans.cleaning.directory import merchant_names
from tillsight.plans.cleaning.purchases import filter_not_null, prepare_purchases
from tillsight.schemas import MERCHANT_COLUMNS
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import (
    read_merchant_updates,
    read_merchants,
    read_purchases,
)


def revenue_by_name_at_purchase(
    purchases: DataFrame, merchants: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate transactions and revenue by merchant id and the merchant's name as of the purchase time.

    Undated purchases and those before the first update use the directory name. The id is used as a fallback while a
    merchant is removed or unnamed. Ties on the update timestamp are broken by the highest ``update_id``.
    """
    new_name = name_or_id(when(~col("removed"), col("merchant_name")))
    name_changes = (
        filter_not_null(updates, "merchant_id")
        .groupBy("merchant_id", col("changed_at").alias("time"))
        .agg(max_by(new_name, "update_id").alias("merchant_name"))
    )
    name_history = name_changes.unionByName(
        filter_not_null(merchant_names(merchants), "merchant_name"),
        allowMissingColumns=True,
    )
    purchase_events = prepare_purchases(purchases, "merchant_id").withColumnRenamed(
        "purchase_date", "time"
    )
    purchase_events = coarsen_timestamps(
        purchase_events.select("merchant_id", "time", "purchase_amount"),
        name_changes,
        "merchant_id",
        "time",
    )
    sales = aggregate_sales(purchase_events, "merchant_id", "time")
    sales_with_names = join_totals_as_of(
        sales, name_history, "merchant_id", "time", "merchant_name"
    )
    totals = merge_totals(
        sales_with_names, "merchant_id", name_or_id().alias("merchant_name")
    )
    return totals.select("merchant_id", "merchant_name", "transactions", "revenue")


def resolve_merchant_identities(merchants: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign each merchant id to a group of ids linked directly or transitively by shared names.

    Names are trimmed and matched ignoring ASCII case; blank names never match. ``group_id`` is the smallest merchant
    id in the group.
    """
    normalised_name = nullif(
        translate(trim("merchant_name"), ascii_uppercase, ascii_lowercase), lit("")
    )
    name_records = filter_not_null(
        merchants.select(*MERCHANT_COLUMNS).union(updates.select(*MERCHANT_COLUMNS)),
        "merchant_id",
    )
    id_name_pairs = materialize(
        name_records.select("merchant_id", normalised_name.alias("name")).distinct()
    )

    # Represent each name by its smallest merchant id, and each id by the smallest representative of its names. Only ids
    # with multiple shared names then add edges, so a name shared by millions of ids collapses to a single graph node.
    name_representatives = (
        filter_not_null(id_name_pairs, "name")
        .groupBy("name")
        .agg(F.min("merchant_id").alias("first_bearer"))
    )
    with_representatives = join_lookup(id_name_pairs, name_representatives, "name")
    links = materialize(
        with_representatives.select(
            "merchant_id", coalesce("first_bearer", "merchant_id").alias("tie")
        )
    )
    merchant_nodes = materialize(
        links.groupBy("merchant_id").agg(F.min("tie").alias("node"))
    )
    components = connected_components(
        join_lookup(links, merchant_nodes, "merchant_id")
        .select("tie", "node")
        .toDF("a", "b")
    )

    with_components = join_lookup(merchant_nodes, components, "node")
    members = materialize(
        with_components.select(
            "merchant_id", coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("merchant_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, "component").drop("component")


def query_revenue_by_name_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each merchant's name as of the purchase time."""
    return revenue_by_name_at_purchase(
        read_purchases(spark, data_dir),
        read_merchants(spark, data_dir),
        read_merchant_updates(spark, data_dir),
    )


def query_merchant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant ids that share current or historical names and may belong to the same business."""
    return resolve_merchant_identities(
        read_merchants(spark, data_dir), read_merchant_updates(spark, data_dir)
    )
