"""Row-level security that restricts regional and community directors to their own scope of the star schema.

This only filters DataFrames. It does not protect the underlying files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.places import region_of
from carelake.operators.frames import union_all
from carelake.operators.skew import broadcast_if_small
from carelake.plans.gold import DIMENSION_KEYS, FACTS, open_star
from carelake.plans.layout import Layer, open_bronze
from carelake.semantic.axes import Axis
from carelake.semantic.dashboard import DEFAULT_SELECTION, KPI_COLUMNS, compute_kpis
from carelake.semantic.selection import Selection

# These dimensions describe residents and their homes, so they expose only IDs referenced by visible fact rows.
SENSITIVE_DIMENSIONS = ("dim_resident", "dim_unit")
SECURED_TABLES = (*FACTS, "dim_community", *SENSITIVE_DIMENSIONS)


class ConflictingAccessError(PermissionError):
    """Raised when an access list maps a user to multiple scopes, making their access ambiguous."""


@dataclass(frozen=True)
class AccessRole:
    """A director role, with its manually maintained access list and the column that holds each user's scope."""

    name: str
    list_name: str
    scope_column: str


REGIONAL_DIRECTOR = AccessRole("region", "security_regional", "region")
COMMUNITY_DIRECTOR = AccessRole("community", "security_community", "community_id")
ROLES = (REGIONAL_DIRECTOR, COMMUNITY_DIRECTOR)


def resolve_user_scopes(access_list_df: DataFrame, role: AccessRole) -> DataFrame:
    """Return each lowercased `email` with its `status` (mapped, conflict or unmapped) and, if mapped, `scope_name`."""
    users_df = (
        access_list_df.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email"))
        .agg(
            F.min(role.scope_column).alias("least"),
            F.max(role.scope_column).alias("greatest"),
        )
    )
    has_single_scope = F.col("least") == F.col("greatest")
    return users_df.select(
        "email",
        F.when(has_single_scope, "mapped")
        .when(~has_single_scope, "conflict")
        .otherwise("unmapped")
        .alias("status"),
        F.when(has_single_scope, F.col("least")).alias("scope_name"),
    )


def read_users(spark: SparkSession, data_dir: str, role: AccessRole) -> DataFrame:
    """Read the role's access list from the Bronze layer and apply `resolve_user_scopes`."""
    return resolve_user_scopes(open_bronze(spark, data_dir).read(role.list_name), role)


def apply_row_level_security(
    star: Layer, users_df: DataFrame, role: AccessRole, email: str
) -> Layer:
    """Filter the star schema to a user's scope. Unknown or unmapped users see only dates and care levels.

    Raises `ConflictingAccessError` if the user has multiple scopes.
    """
    user = users_df.filter(F.col("email") == F.lower(F.lit(email))).first()
    if user and user.status == "conflict":
        raise ConflictingAccessError(
            f"{email} has more than one {role.scope_column} in {role.list_name}"
        )
    scopes = [user.scope_name] if user and user.status == "mapped" else []
    selection = (
        Selection(regions=scopes)
        if role == REGIONAL_DIRECTOR
        else Selection(communities=scopes)
    )
    filtered_star = selection.apply(star)

    def restrict_dimension(table_name: str, df: DataFrame) -> DataFrame:
        if table_name == "dim_community":
            return df.filter(F.col("community_id").isin(*selection.community_ids()))
        if table_name in SENSITIVE_DIMENSIONS:
            return df.join(
                _get_referenced_keys(filtered_star, table_name),
                DIMENSION_KEYS[table_name],
                "left_semi",
            )
        return df

    return filtered_star.restrict(restrict_dimension)


def _get_referenced_keys(star: Layer, dimension: str) -> DataFrame:
    """Return the distinct dimension keys referenced by any fact row."""
    fact_names = [
        name for name, fact in FACTS.items() if dimension in fact.relationships
    ]
    return star.stack(
        fact_names,
        lambda name: star.with_repeats(name).select(DIMENSION_KEYS[dimension]),
    ).distinct()


def count_visible_rows_by_region(star: Layer) -> DataFrame:
    """Count the rows of each secured table visible to each region's director, scanning each fact table once.

    Access to a fact row also exposes the dimension rows it references. References are aggregated by ID
    before the dimension join, so a placeholder ID is looked up only once per region.
    """

    def explode_references(fact_name: str) -> DataFrame:
        foreign_keys = {
            table: key
            for table, key in FACTS[fact_name].relationships.items()
            if table in SECURED_TABLES
        }
        id_by_table = F.map_from_arrays(
            F.lit([fact_name, *foreign_keys]),
            F.array(F.lit(None), *foreign_keys.values()),
        )
        fact_df = star.columns(fact_name, *foreign_keys.values()).withColumn(
            "region", region_of(F.col("community_id"))
        )
        return fact_df.select(
            "region", F.explode(id_by_table).alias("table_name", "id")
        )

    def select_dimension_keys(dimension: str) -> DataFrame:
        return star.table(dimension).select(
            F.lit(dimension).alias("table_name"),
            F.col(DIMENSION_KEYS[dimension]).alias("id"),
        )

    dimension_keys_df = star.stack(
        SENSITIVE_DIMENSIONS, select_dimension_keys
    ).withColumn("is_known", F.lit(True))
    references_df = (
        star.stack(FACTS, explode_references)
        .groupBy("region", "table_name", "id")
        .count()
    )
    # The community dimension is derived from the fact tables, so it contains every community they reference.
    exists_in_dimension = F.col("is_known") | (F.col("table_name") == "dim_community")
    row_count = F.when(F.col("table_name").isin(*FACTS), F.col("count")).when(
        exists_in_dimension, 1
    )
    joined_df = references_df.join(dimension_keys_df, ["table_name", "id"], "left")
    return joined_df.groupBy("region", "table_name").agg(
        F.sum(row_count).alias("visible_rows")
    )


def rls_region(
    spark: SparkSession, data_dir: str, unlisted_email: str = "nobody@homes.example"
) -> DataFrame:
    """Audit access by counting the rows of each secured table visible to each regional director.

    `unlisted_email` is an address not on the access list, included to show that such a user sees no rows.
    Rows are counted once per region rather than once per user.
    """
    role = REGIONAL_DIRECTOR
    access_list_df = open_bronze(spark, data_dir).read(role.list_name)
    users_df = resolve_user_scopes(
        union_all(
            [
                access_list_df,
                spark.range(1).select(F.lit(unlisted_email).alias("email")),
            ]
        ),
        role,
    )
    table_names = F.explode(F.lit(list(SECURED_TABLES)))
    user_tables_df = users_df.withColumnRenamed("scope_name", "region").withColumn(
        "table_name", table_names
    )
    return user_tables_df.join(
        count_visible_rows_by_region(open_star(spark, data_dir)),
        ["region", "table_name"],
        "left",
    ).select(
        "email",
        "table_name",
        "status",
        F.zeroifnull("visible_rows").alias("visible_rows"),
    )


def rls_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community director's residents, with record counts limited to that director's community."""
    star = open_star(spark, data_dir)
    count_columns = {
        "fact_resident_month": "snapshot_rows",
        "fact_incident": "incident_rows",
        "fact_lease": "lease_rows",
    }
    records_df = star.stack(
        count_columns,
        lambda name: star.columns(name, "resident_id", "community_id").withColumn(
            count_columns[name], F.lit(1)
        ),
    )
    residents_df = (
        records_df.dropna(subset=["resident_id", "community_id"])
        .groupBy("resident_id", "community_id")
        .agg(*(F.count(column).alias(column) for column in count_columns.values()))
        .join(
            star.table("dim_resident").select("resident_id", "admit_date"),
            "resident_id",
            "left",
        )
    )
    users_df = read_users(spark, data_dir, COMMUNITY_DIRECTOR).select(
        "email", F.col("scope_name").alias("community_id")
    )
    return residents_df.join(broadcast_if_small(users_df), "community_id").select(
        "email", "resident_id", "community_id", "admit_date", *count_columns.values()
    )


def secured_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dashboard KPIs for each regional and community director under row-level security.

    KPIs are computed once per region and community. Grant keys are prefixed with the role, so a region
    name in the community directors' access list grants no access.
    """

    def build_grant_keys(community_id: Column) -> Column:
        return F.array(
            F.concat(F.lit(f"{REGIONAL_DIRECTOR.name}:"), region_of(community_id)),
            F.concat(F.lit(f"{COMMUNITY_DIRECTOR.name}:"), community_id),
        )

    grant_axis = Axis("grant", "dim_community", build_grant_keys, overlapping=True)
    kpis_df = compute_kpis(
        open_star(spark, data_dir), [grant_axis], selection, data_end_by=[grant_axis]
    )
    users_df = union_all(
        read_users(spark, data_dir, role).withColumn("access_role", F.lit(role.name))
        for role in ROLES
    )
    user_grants_df = users_df.withColumn(
        "grant", F.concat("access_role", F.lit(":"), "scope_name")
    )
    return user_grants_df.join(kpis_df, "grant", "left").select(
        "access_role", "email", "scope_name", *KPI_COLUMNS
    )
