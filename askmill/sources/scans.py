"""Inspect and filter the catalog table scans in a DataFrame's logical plan.

Using the resolved plan rather than SQL text makes this independent of how a table is referenced: by
qualified or unqualified name, through a view, in a subquery, or via the DataFrame API.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class Scan:
    """A leaf node of a logical plan, with its catalog table and the filter directly above it, if any.

    ``is_shared`` is true for a scan inside a CTE definition, which may be referenced more than once.
    """

    node: JavaObject
    table: str | None
    condition: JavaObject | None
    is_shared: bool

    @property
    def identity(self) -> int:
        """The first column's expression ID, which distinguishes scans of one table before and after optimization."""
        return self.node.output().head().exprId().id()

    @property
    def is_cached(self) -> bool:
        return self.node.nodeName() == "InMemoryRelation"


def query_in_database(
    spark: SparkSession, statement: str, database: str, time_zone: str | None = None
) -> DataFrame | None:
    """Analyze a SQL query, resolving unqualified table names in ``database`` and timestamps in ``time_zone``.

    The session's database and time zone are unchanged. Non-query statements are not executed and return None.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    sql_package = spark._jvm.org.apache.spark.sql
    cloned_session.catalog().setCurrentDatabase(database)
    if time_zone:
        cloned_session.conf().set("spark.sql.session.timeZone", time_zone)
    session_state = cloned_session.sessionState()
    # Spark parses timestamp literals in the time zone of the thread's active session.
    sql_package.classic.SparkSession.setActiveSession(cloned_session)
    try:
        parsed_plan = session_state.sqlParser().parsePlan(statement)
    finally:
        sql_package.classic.SparkSession.setActiveSession(spark._jsparkSession)
    plan = session_state.executePlan(
        parsed_plan, sql_package.execution.CommandExecutionMode.SKIP()
    ).analyzed()
    command_cls = "org.apache.spark.sql.catalyst.plans.logical.Command"
    if any(
        is_instance_of(spark.sparkContext._gateway, node, command_cls)
        for node in (plan, *items(plan.children()))
    ):
        return None
    return _plan_to_dataframe(spark, plan)


def get_analyzed_scans(df: DataFrame) -> list[Scan]:
    """Return the scans in the analyzed plan, before optimization."""
    return list(_iter_scans(_analyzed_plan(df)))


def get_optimized_scans(df: DataFrame) -> list[Scan]:
    """Return the scans after constant folding, filter inference across joins and predicate pushdown."""
    return list(_iter_scans(df._jdf.queryExecution().optimizedPlan()))


def filter_scans(
    df: DataFrame, get_condition: Callable[[Scan], Column | None]
) -> DataFrame:
    """Filter each scan for which ``get_condition`` returns a predicate. Table names are lowercase ``database.table``."""
    spark, plan = df.sparkSession, _analyzed_plan(df)
    replacements = spark._jvm.java.util.HashMap()
    for scan in _iter_scans(plan):
        if (condition := get_condition(scan)) is not None:
            replacements.put(
                scan.node,
                _analyzed_plan(_plan_to_dataframe(spark, scan.node).filter(condition)),
            )
    return _plan_to_dataframe(
        spark,
        plan.transformUpWithSubqueries(spark._jvm.PythonUtils.toScalaMap(replacements)),
    )


def try_condition_with_value(
    condition: JavaObject, attribute: JavaObject, value: Column
) -> Column:
    """Substitute ``value`` for ``attribute`` in a scan's condition. Evaluation errors yield null."""
    spark = SparkSession.active()
    replacements = spark._jvm.java.util.HashMap()
    replacements.put(attribute, spark._jsparkSession.expression(value._jc))
    rewritten = condition.transformUp(spark._jvm.PythonUtils.toScalaMap(replacements))
    sql_package = spark._jvm.org.apache.spark.sql
    return Column(
        sql_package.classic.ExpressionUtils.column(
            sql_package.catalyst.expressions.TryEval(rewritten)
        )
    )


def items(sequence: JavaObject) -> list[JavaObject]:
    """Convert a Scala collection to a Python list."""
    iterator = sequence.iterator()
    return [iterator.next() for _ in range(sequence.size())]


def _iter_scans(
    plan: JavaObject, condition: JavaObject | None = None, is_shared: bool = False
) -> Iterator[Scan]:
    node_name = plan.nodeName()
    children = items(plan.children())
    is_shared |= node_name == "CTERelationDef"
    if not children:
        yield Scan(
            plan,
            _table_name(plan) if node_name == "LogicalRelation" else None,
            condition,
            is_shared,
        )
    for child in children:
        yield from _iter_scans(
            child, plan.condition() if node_name == "Filter" else None, is_shared
        )
    for subquery in items(plan.subqueries()):
        yield from _iter_scans(subquery, None, is_shared)


def _table_name(relation: JavaObject) -> str | None:
    if relation.catalogTable().isEmpty():
        return None
    table = relation.catalogTable().get()
    return f"{table.database()}.{table.identifier().table()}".lower()


def _analyzed_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().analyzed()


def _plan_to_dataframe(spark: SparkSession, plan: JavaObject) -> DataFrame:
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )
