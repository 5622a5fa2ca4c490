"""Salary rankings: the n-th highest salary overall and per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwise.operators.ranking import nth_by_position, nth_in_groups
from wattwise.sources.tables import read_table

COLUMNS = ("department_id", "employee_id", "full_name", "salary")


def nth_highest(staff: DataFrame, n: int = 2) -> DataFrame:
    """The one employee in position n by salary (ties take separate positions,
    broken by employee id); no row when fewer employees have a salary."""
    return nth_by_position(staff, "salary", n, "employee_id").select("employee_id", "full_name", "salary")


def nth_highest_by_department(staff: DataFrame, n: int = 2, method: str = "dense_rank") -> DataFrame:
    """Per department (NULL is a department), the employees at rank n of salary."""
    return nth_in_groups(staff, ["department_id"], "salary", n, method).select(*COLUMNS)


def run_nth_highest_salary(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The employee in position n by salary, ties in separate positions."""
    return nth_highest(read_table(spark, root, "staff"), n)


def run_nth_highest_salary_by_department(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Per department, the employees at the n-th highest distinct salary."""
    return nth_highest_by_department(read_table(spark, root, "staff"), n, "dense_rank")


def run_nth_rank_salary_by_department(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Per department, the employees whose salary rank (with gaps) is n."""
    return nth_highest_by_department(read_table(spark, root, "staff"), n, "rank")
