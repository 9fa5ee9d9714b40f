"""Entry points that run each streaming job over a full data directory in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.sources.inputs import stream_table
from deskfunnel.sources.warehouse import Warehouse
from deskfunnel.streaming.hourly_funnel import HourlyFunnel
from deskfunnel.streaming.incremental_load import IncrementalLoad
from deskfunnel.streaming.intake_timeouts import IntakeTimeouts
from deskfunnel.streaming.job import StreamJob
from deskfunnel.streaming.order_state import OrderState
from deskfunnel.streaming.scoreboard import Scoreboard
from deskfunnel.streaming.sessions import AgentSessions
from deskfunnel.streaming.shipments import ApprovalShipments

_JOBS = (
    IncrementalLoad,
    Scoreboard,
    HourlyFunnel,
    OrderState,
    AgentSessions,
    ApprovalShipments,
    IntakeTimeouts,
)

STREAM_JOBS = {job.name: job for job in _JOBS}


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed pages into the logs table, one commit per batch, and return its rows."""
    return _run_stream_job(IncrementalLoad, spark, data_dir)


def stream_agent_kpis(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute running KPIs per agent from the audit feed, with corrections applied."""
    return _run_stream_job(Scoreboard, spark, data_dir, funnel)


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute call centre funnel metrics over one-hour windows that slide every 15 minutes."""
    return _run_stream_job(HourlyFunnel, spark, data_dir, funnel)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current state of each order from the feed's creates, updates and deletes."""
    return _run_stream_job(OrderState, spark, data_dir)


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's order edits into work sessions."""
    return _run_stream_job(AgentSessions, spark, data_dir)


def stream_approval_to_shipment(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Join approvals to shipments within the next 24 hours, keeping unmatched approvals."""
    return _run_stream_job(ApprovalShipments, spark, data_dir, funnel)


def stream_intake_timeouts(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return alerts for leads that were idle in an intake status for more than 24 hours."""
    return _run_stream_job(IntakeTimeouts, spark, data_dir, funnel)


def _run_stream_job(
    job: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
) -> DataFrame:
    stream_df = stream_table(spark, data_dir, job.reads)
    return job(Warehouse.temporary(spark, data_dir), funnel).run(stream_df)
