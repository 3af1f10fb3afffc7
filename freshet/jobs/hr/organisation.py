"""Employee directory, management hierarchy and cost center headcounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from freshet.functions.lists import first_element, first_where
from freshet.jobs.hr.employees import get_default_job_ids
from freshet.jobs.hr.pulls import get_valid_records
from freshet.operators.columns import union_all
from freshet.operators.hierarchy import find_ancestors, traverse_to_root
from freshet.operators.keys import lookup_join
from freshet.plans.hr import COST_CENTER_ENDPOINTS, COST_CENTER_PREFIX
from freshet.sources.tables import read_table
from freshet.workspace import materialize

# The ``index`` value that identifies the department among an employee's default cost centers.
DEPARTMENT_INDEX = 1


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's job title, department and first manager. Unmatched lookups are null."""
    responses = read_table(spark, data_dir, "hr_responses")
    details = read_table(spark, data_dir, "employee_details")
    department_id = first_where(
        "cost_centers_info.defaults", "index", DEPARTMENT_INDEX
    )["value"]["id"]
    employees = details.select(
        "id", department_id.alias("department_id"), _first_manager().alias("manager_id")
    )
    employees = employees.join(get_default_job_ids(responses), "id", "left")
    titles = _current(get_valid_records(responses, "job_lookups"), "display_name")
    employees = lookup_join(
        employees,
        titles.selectExpr("id AS job_id", "display_name AS job_title"),
        ["job_id"],
    )
    departments = _current(get_valid_records(responses, "cost_centers_dept"), "name")
    employees = lookup_join(
        employees,
        departments.selectExpr("id AS department_id", "name AS department"),
        ["department_id"],
    )
    employees = lookup_join(
        employees,
        details.selectExpr("id AS manager_id", "last_name AS manager_last_name"),
        ["manager_id"],
    )
    return employees.select(
        "id", "job_title", "department", "manager_id", "manager_last_name"
    )


def manager_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the first-manager hierarchy to its root and count each employee's direct and indirect reports."""
    edges = read_table(spark, data_dir, "employee_details").select(
        "id", _first_manager().alias("parent_id")
    )
    return traverse_to_root(edges, weight="1").selectExpr(
        "id",
        "state = 'loop' AS in_loop",
        "top_id",
        "depth",
        "subtree_weight - 1 AS people_below",
    )


def cost_center_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost center's direct headcount and its total headcount including all descendants."""
    records = get_valid_records(
        read_table(spark, data_dir, "hr_responses"), *COST_CENTER_ENDPOINTS
    )
    centers = materialize(_current(records, "parent_id"))
    assignments = read_table(spark, data_dir, "employee_details").selectExpr(
        "id AS employee_id",
        "explode(array_distinct(cost_centers_info.defaults.value.id)) AS id",
    )
    tree_assignments = lookup_join(
        assignments, centers.select("endpoint", "id"), ["id"], "inner"
    )
    # Employees with the same cost centers in a tree are rolled up as one team. Each collected list covers only one employee.
    employee_centers = tree_assignments.groupBy("employee_id", "endpoint").agg(
        expr("sort_array(collect_list(id)) AS team")
    )
    teams = (
        employee_centers.groupBy("endpoint", "team")
        .count()
        .selectExpr("*", "explode(team) AS id")
    )
    teams = materialize(teams.selectExpr("struct(endpoint, id) AS id", "team", "count"))
    nodes = centers.selectExpr(
        "struct(endpoint, id) AS id",
        "IF(parent_id IS NULL, NULL, struct(endpoint, parent_id AS id)) AS parent_id",
    )

    # A single-center team can't be double-counted unless its path reaches a cycle, so a plain subtree sum is enough.
    weighted_nodes = nodes.join(teams.filter("size(team) = 1"), "id", "left")
    traversal = materialize(
        traverse_to_root(weighted_nodes, weight="coalesce(count, 0)")
    )
    teams_to_expand = lookup_join(
        teams,
        traversal.select("id", "state"),
        ["id"],
        "semi",
        "size(team) > 1 OR state = 'loop'",
    )
    ancestors = find_ancestors(
        nodes, materialize(teams_to_expand.select("id").distinct())
    )
    ancestor_counts = lookup_join(
        teams_to_expand, ancestors, ["id"], "inner"
    ).selectExpr("ancestor_id AS id", "team", "count AS total")
    partial_counts = [
        teams.selectExpr("id", "count AS direct"),
        traversal.selectExpr("id", "subtree_weight AS total"),
    ]
    counts = (
        union_all([*partial_counts, ancestor_counts.distinct()])
        .selectExpr("id.*", "direct", "total")
        .groupBy("endpoint", "id")
    )
    counts = counts.agg(expr("sum(direct) AS direct"), expr("sum(total) AS total"))
    return centers.join(counts, ["endpoint", "id"], "left").selectExpr(
        f"replace(endpoint, '{COST_CENTER_PREFIX}') AS tree",
        "id",
        "parent_id",
        "coalesce(direct, 0) AS direct_employees",
        "coalesce(total, 0) AS total_employees",
    )


def _first_manager() -> Column:
    return first_element("managers")["empl_ref"]["account_id"]


def _current(records: DataFrame, column: str) -> DataFrame:
    """Return the latest value of ``column`` per endpoint and id, taking the minimum of duplicates within a pull."""
    per_pull = (
        records.filter("id IS NOT NULL")
        .groupBy("endpoint", "id", "fetched_at")
        .agg(F.min(column).alias(column))
    )
    return per_pull.groupBy("endpoint", "id").agg(
        max_by(column, "fetched_at").alias(column)
    )
