"""Evolutionary search over entry time, side, take profit and stop loss, within a backtest budget."""

import random
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, least, lit

from wickwork.functions.metrics import outcome_aggregates
from wickwork.operators.ordered import add_row_numbers
from wickwork.plans.sweeps import filter_valid_strategies, compute_sweep_results
from wickwork.sources.scratch import checkpoint
from wickwork.strategy import MORNING_BUY, RULE_PARAMETER_NAMES, SIDES

_TRIAL_COLUMNS = ("trial", "generation", "parent_trial", *RULE_PARAMETER_NAMES)
_RULE_SCHEMA = "start_hour int, start_minute int, type_order string, take_profit int, stop_loss int"
_METRIC_COLUMNS = ["closed_trades", "win_trades", "net_pips"]
_MINUTE_SHIFTS = (-120, -60, -30, 0, 0, 30, 60, 120)


class Rule(NamedTuple):
    start_hour: int
    start_minute: int
    type_order: str
    take_profit: int
    stop_loss: int


def search_strategies(
    candles: DataFrame,
    known_strategies: DataFrame,
    *,
    generations: int = 2,
    trials_per_generation: int = 16,
    parents: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return one row per trial with its net pips across all symbols; `is_best` flags the top trial.

    Every known rule with a valid time and positive distances is scored first, so the best trial is
    never worse than any of them. Each of the subsequent `generations` mutates the top `parents`
    rules so far and scores the offspring in one sweep over all candles. No rule is evaluated twice,
    and only the parents' results are collected to the driver. Deterministic for a given seed.
    """
    spark = candles.sparkSession
    rng = random.Random(seed)
    trials = _score_trials(_build_initial_trials(known_strategies), candles)
    for generation in range(2, generations + 2):
        offspring = _generate_offspring(
            _select_top_rules(trials, parents), trials, trials_per_generation, rng
        )
        batch = [
            dict(zip(_TRIAL_COLUMNS, (trial_id, generation, parent_id, *rule)))
            for trial_id, (rule, parent_id) in enumerate(
                offspring.items(), start=trials.count() + 1
            )
        ]
        schema = f"trial int, generation int, parent_trial int, {_RULE_SCHEMA}"
        candidates = spark.createDataFrame(pa.Table.from_pylist(batch), schema)
        trials = trials.union(_score_trials(candidates, candles))
    [(_, best_trial_id)] = _select_top_rules(trials, 1)
    return trials.withColumn("is_best", col("trial") == best_trial_id)


def _build_initial_trials(strategies: DataFrame) -> DataFrame:
    is_valid_time = col("start_hour").between(0, 23) & col("start_minute").between(
        0, 59
    )
    eligible = filter_valid_strategies(strategies).filter(
        is_valid_time & (least("take_profit", "stop_loss") > 0)
    )
    if eligible.isEmpty():
        default_rule = Rule(
            *(getattr(MORNING_BUY, name) for name in RULE_PARAMETER_NAMES)
        )
        eligible = _rules_to_dataframe(strategies.sparkSession, [default_rule])
    rules = (
        eligible.select(*RULE_PARAMETER_NAMES)
        .distinct()
        .withColumn("generation", lit(1))
    )
    return (
        add_row_numbers(rules, ["generation"], RULE_PARAMETER_NAMES)
        .withColumns(
            {"trial": col("id").cast("int"), "parent_trial": lit(None).cast("int")}
        )
        .select(*_TRIAL_COLUMNS)
    )


def _select_top_rules(trials: DataFrame, count: int) -> list[tuple[Rule, int]]:
    top_trials = trials.orderBy(desc("net_pips"), "trial").take(count)
    return [
        (Rule(*(row[name] for name in RULE_PARAMETER_NAMES)), row["trial"])
        for row in top_trials
    ]


def _generate_offspring(
    parent_rules: Sequence[tuple[Rule, int]],
    trials: DataFrame,
    count: int,
    rng: random.Random,
) -> dict[Rule, int]:
    """Return `count` new rules mapped to parent trial IDs, deduplicated by a join with `trials`."""
    offspring = {}
    seen = {rule for rule, _ in parent_rules}
    while len(offspring) < count:
        for parent, parent_id in rng.choices(parent_rules, k=count - len(offspring)):
            seen.add(child := _mutate_rule(parent, rng, seen))
            offspring[child] = parent_id
        candidates = broadcast(
            _rules_to_dataframe(trials.sparkSession, list(offspring))
        )
        for duplicate in (
            trials.join(candidates, list(RULE_PARAMETER_NAMES))
            .select(*RULE_PARAMETER_NAMES)
            .collect()
        ):
            del offspring[Rule(*duplicate)]
    return offspring


def _rules_to_dataframe(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([r._asdict() for r in rules]), _RULE_SCHEMA
    )


def _mutate_rule(rule: Rule, rng: random.Random, seen: set[Rule]) -> Rule:
    """Apply successive random mutations to `rule` until the result is not in `seen`."""

    def perturb_distance(pips: int) -> int:
        return max(1, round(pips * rng.lognormvariate(0, 0.35) + rng.uniform(-1, 1)))

    while rule in seen:
        minute = (
            60 * rule.start_hour + rule.start_minute + rng.choice(_MINUTE_SHIFTS)
        ) % 1440
        side = rng.choice(SIDES) if rng.random() < 0.25 else rule.type_order
        rule = Rule(
            *divmod(minute, 60),
            side,
            perturb_distance(rule.take_profit),
            perturb_distance(rule.stop_loss),
        )
    return rule


def _score_trials(trials: DataFrame, candles: DataFrame) -> DataFrame:
    strategies = trials.withColumns({"strategy_id": col("trial"), "lot_size": lit(1)})
    totals = (
        compute_sweep_results(strategies, candles)
        .groupBy(col("strategy_id").alias("trial"))
        .agg(*outcome_aggregates(*_METRIC_COLUMNS))
    )
    return checkpoint(trials.join(totals, "trial", "left").fillna(0, _METRIC_COLUMNS))
