"""Simulate compounding for each stored run, sizing every stake from the account balance.

Each stake depends on all earlier trades, so a running sum cannot be used. Runs are split into
chunks that are replayed sequentially, with all runs processed in parallel. While the stake is
constant the balance is linear in the pips, so consecutive constant-stake chunks are applied in one
step from their summaries. A long run usually ends up at a zero or maximum stake, and then finishes
in one more pass.

All amounts are integer cents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wickwork.functions.trading import PIP_TOTAL_TYPE, to_cents
from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.ordered import running_count, total
from wickwork.plans.journals import order_trades_by_run
from wickwork.sources.scratch import checkpoint
from wickwork.sources.store import Store

START_BALANCE = 10_000_00
BALANCE_PER_STAKE = 1_000_00
MAX_STAKE = 999

_ACCOUNT_FIELDS = ("balance", "peak", "lowest", "staked", "pips_so_far")


def simulate_compounding(journals: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Return each run's final, peak and lowest balance, and its count of trades with a stake."""
    # Partition by chunk so that each pass reads only the partitions it needs.
    table = Store.temporary(journals.sparkSession).table("chunks")
    chunks = table.replace(_build_chunks(journals, chunk_size), partition_by=["chunk"])
    summaries = checkpoint(chunks.filter(col("chunk") > 0).drop("pips"))

    start_balance = lit(START_BALANCE)
    initial_account = _account_struct(
        start_balance, start_balance, start_balance, lit(0), lit(0)
    )
    current_chunks = chunks.filter(col("chunk") == 0).withColumn(
        "account", initial_account
    )
    completed_dfs = []
    while True:
        account = aggregate("pips", col("account"), _apply_trade)
        replayed_df = current_chunks.select(
            "run_id", col("chunk").alias("done"), account.alias("account")
        )
        state_df = checkpoint(_skip_constant_stake_chunks(replayed_df, summaries))
        completed_dfs.append(state_df.filter(isnull("chunk")))
        pending_df = state_df.filter(isnotnull("chunk"))
        if not (runs_per_chunk := dict(pending_df.groupBy("chunk").count().collect())):
            break
        lookup_df = broadcast_if_small(pending_df, at_most=sum(runs_per_chunk.values()))
        current_chunks = chunks.filter(col("chunk").isin(*runs_per_chunk)).join(
            lookup_df, ["run_id", "chunk"]
        )

    def to_currency(field: str) -> Column:
        return (col("account")[field].cast("decimal(20,0)") / 100).cast(PIP_TOTAL_TYPE)

    return reduce(DataFrame.union, completed_dfs).select(
        "run_id",
        to_currency("balance").alias("final_balance"),
        to_currency("peak").alias("peak_balance"),
        to_currency("lowest").alias("lowest_balance"),
        col("account.staked").alias("staked_trades"),
    )


def _build_chunks(journals: DataFrame, chunk_size: int) -> DataFrame:
    """Split runs into chunks, each with its ordered pips and the min, max and last running total."""
    pips = to_cents(zeroifnull("booked_pips"))
    sorted_trades = sort_array(collect_list(struct("place", pips.alias("pips"))))
    return (
        order_trades_by_run(journals)
        .running(place=running_count(), so_far=total(pips))
        .rows.groupBy("run_id", floor((col("place") - 1) / chunk_size).alias("chunk"))
        .agg(
            sorted_trades["pips"].alias("pips"),
            count("*").alias("trades"),
            F.min("so_far").alias("least_sum"),
            F.max("so_far").alias("greatest_sum"),
            max_by("so_far", "place").alias("last_sum"),
        )
    )


def _skip_constant_stake_chunks(accounts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Advance each account to the next `chunk` in which its stake changes; null if none is left."""
    account, chunk = col("account"), col("chunk")
    stake = _stake_size(account["balance"])

    def project_balance(cumulative_pips: Column) -> Column:
        return account["balance"] + stake * (cumulative_pips - account["pips_so_far"])

    def when_skippable(name: str) -> Column:
        is_before_change = isnull("change") | (chunk < col("change"))
        return when((chunk > col("done")) & is_before_change, col(name))

    min_stake, max_stake = (
        _stake_size(project_balance(col(name)))
        for name in ("least_sum", "greatest_sum")
    )
    has_stake_change = (chunk > col("done")) & (
        (min_stake != stake) | (max_stake != stake)
    )
    last_sum = coalesce(
        max_by("last_sum", when_skippable("chunk")), account["pips_so_far"]
    )
    updated_account = _account_struct(
        project_balance(last_sum),
        greatest(
            account["peak"], project_balance(F.max(when_skippable("greatest_sum")))
        ),
        least(account["lowest"], project_balance(F.min(when_skippable("least_sum")))),
        account["staked"]
        + zeroifnull(when(stake > 0, F.sum(when_skippable("trades")))),
        last_sum,
    )
    return (
        accounts.join(summaries, "run_id", "left")
        .withColumn(
            "change",
            F.min(when(has_stake_change, chunk)).over(Window.partitionBy("run_id")),
        )
        .groupBy("run_id", "account", "change")
        .agg(updated_account.alias("advanced"))
        .select(
            "run_id", col("change").alias("chunk"), col("advanced").alias("account")
        )
    )


def _apply_trade(account: Column, pips: Column) -> Column:
    stake = _stake_size(account["balance"])
    balance = account["balance"] + stake * pips
    return _account_struct(
        balance,
        greatest(account["peak"], balance),
        least(account["lowest"], balance),
        account["staked"] + (stake > 0).cast("int"),
        account["pips_so_far"] + pips,
    )


def _stake_size(balance: Column) -> Column:
    """Return the stake in hundredths of a lot, each worth one currency unit per pip."""
    return greatest(lit(0), least(floor(balance / BALANCE_PER_STAKE), lit(MAX_STAKE)))


def _account_struct(*values: Column) -> Column:
    return struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(_ACCOUNT_FIELDS, values)
        )
    )
