"""Cluster duplicate patient records using deterministic matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, explode, lit, ltrim, when

from careloom.functions.codes import clean_code
from careloom.functions.days import parse_date
from careloom.operators.graph import connected_components, link_by_key
from careloom.operators.skew import salted_join
from careloom.sources.chart import Chart


def chart_number() -> Column:
    """Return the chart number without leading zeros; null unless it is all digits and non-zero."""
    digits = ltrim("med_rec_nbr", lit("0"))
    return when(digits.rlike(r"\A[0-9]+\z"), digits)


def duplicate_clusters(chart: Chart) -> DataFrame:
    """Return each person with their cluster's master id (the lowest ``person_id``) and size.

    Two records are linked if they share both names and the birth date, or the chart number. Each
    cluster is a connected component of the resulting graph.
    """
    first_name = clean_code("first_name")
    last_name = clean_code("last_name")
    birth_date = parse_date("date_of_birth")
    has_full_identity = (
        first_name.isNotNull() & last_name.isNotNull() & birth_date.isNotNull()
    )
    match_keys = array(
        when(
            has_full_identity, array(first_name, last_name, birth_date.cast("string"))
        ),
        when(chart_number().isNotNull(), array(chart_number())),
    )
    node_keys = (
        chart["person"].select("person_id", explode(match_keys)).toDF("node", "key")
    )
    members = connected_components(link_by_key(node_keys)).toDF(
        "person_id", "master_person_id"
    )
    cluster_sizes = members.groupBy("master_person_id").agg(
        count("*").alias("cluster_size")
    )
    clustered = salted_join(
        members, cluster_sizes, ["master_person_id"], row_id="person_id"
    )
    return (
        chart["person"]
        .join(clustered, "person_id", "left")
        .select(
            "person_id",
            coalesce("master_person_id", "person_id").alias("master_person_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
