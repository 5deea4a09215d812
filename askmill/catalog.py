"""Register an existing warehouse's tables in the session catalog so they can be queried with SQL."""

from askmill.analytics import marts as analytic_marts
from askmill.plans.deleted_accounts import DELETED_USERS
from askmill.plans.history import HISTORY_DIMENSIONS
from askmill.plans.refresh import MART_MODELS, expose_bridge
from askmill.plans.tables import BRIDGE, DIM_TAGS, RAW, STAGED
from askmill.quality.completeness import EXPORT_COUNTS
from askmill.quality.quarantine import CLEAN, QUARANTINE
from askmill.sources.schemas import QUESTIONS
from askmill.sources.warehouse import Warehouse

# All tables that a warehouse can contain.
TABLES = (
    DELETED_USERS,
    EXPORT_COUNTS,
    *CLEAN.values(),
    *QUARANTINE.values(),
    *RAW.values(),
    *STAGED.values(),
    *MART_MODELS,
    *(history.table for history in HISTORY_DIMENSIONS.values()),
    analytic_marts.TECHNOLOGY_TRENDS,
    analytic_marts.USER_ENGAGEMENT,
    analytic_marts.QUESTION_QUALITY,
    analytic_marts.ANSWER_PERFORMANCE,
)


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register each fully written table, plus the bridge if its inputs exist, and return their SQL names."""
    existing_tables = [table for table in TABLES if warehouse.exists(table)]
    for table in existing_tables:
        warehouse.read(table)
    if {STAGED[QUESTIONS], DIM_TAGS} <= set(existing_tables):
        expose_bridge(warehouse)
        existing_tables.append(BRIDGE)
    return [warehouse.sql_name(table) for table in existing_tables]
