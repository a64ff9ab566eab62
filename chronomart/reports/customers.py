"""Customer reports: counts over time and duplicate account detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.components import find_connected_components
from chronomart.operators.intervals import daily_census
from chronomart.operators.joins import join_lookup
from chronomart.storage.scratch import materialize


def count_customers_by_day(
    customer_versions_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers and marketing opt-ins by city and loyalty tier as of each daily run."""
    conditions = {"customer_count": "true", "opted_in_count": "marketing_opt_in"}
    return daily_census(
        customer_versions_df, ["city", "loyalty_tier"], conditions, start_date, end_date
    )


def count_customers_by_status(customers_df: DataFrame) -> DataFrame:
    """Return one row with the total, active and erased customer counts."""
    return customers_df.selectExpr(
        "count(*) AS all_customers",
        "count_if(NOT is_deleted_in_source) AS active_customers",
        "count_if(is_deleted_in_source) AS erased_customers",
    )


def find_duplicate_groups(customers_df: DataFrame) -> DataFrame:
    """Group customers transitively linked by email or phone, using the minimum ID as the group ID.

    Customers that share a contact value each get one edge to the minimum ID among them, so the edge
    count grows linearly rather than quadratically when many accounts use the same value.
    """
    customer_details_df = materialize(
        customers_df.select("customer_id", "email", "phone")
    )
    contacts_df = customer_details_df.selectExpr(
        "customer_id",
        "explode(array('email ' || nullif(email, ''), 'phone ' || nullif(phone, ''))) AS contact",
    ).where("contact IS NOT NULL")
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("users"))
        .where("users > 1")
    )
    edges_df = join_lookup(
        contacts_df, shared_contacts_df, "contact", spread_by="customer_id", how="inner"
    )
    non_root_nodes_df = find_connected_components(
        edges_df.select("customer_id", "first_id")
    )
    sizes_df = non_root_nodes_df.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members_df = non_root_nodes_df.union(sizes_df.select("root", "root"))
    groups_df = join_lookup(
        members_df, sizes_df, "root", spread_by="node"
    ).withColumnRenamed("node", "customer_id")
    return customer_details_df.join(groups_df, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(root, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
