"""Genetic algorithm for hyperparameter tuning, using selection, crossover, mutation and elitism."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from keelwatch.functions.randomness import DEFAULT_SEED
from keelwatch.session import run_concurrently
from keelwatch.training.spaces import Candidate, Space, candidate_at

logger = logging.getLogger(__name__)

_STRATEGIES = {
    "selection": ("tournament", "roulette", "rank"),
    "crossover": ("uniform", "one_point", "two_point"),
    "mutation": ("gaussian", "uniform", "adaptive"),
}


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic search configuration.

    The search stops early once the relative improvement over ``patience`` generations is within ``tolerance``.
    """

    population: int = 50
    survivors: int = 10
    max_generations: int = 100
    patience: int = 10
    tolerance: float = 1e-6
    selection: str = "tournament"
    crossover: str = "uniform"
    mutation: str = "gaussian"
    mutation_rate: float = 0.3
    minimize: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        for name, choices in _STRATEGIES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        if not 0 < self.survivors < self.population:
            raise ValueError("Some, but not all, of a generation must survive")


class GenerationStats(NamedTuple):
    """Fitness statistics for a generation's successful candidates, and the diversity of its whole population."""

    number: int
    best_fitness: float
    mean_fitness: float
    worst_fitness: float
    diversity: float
    best: Candidate


def run_genetic_search(
    spark: SparkSession,
    fitness_fn: Callable[[Candidate], float],
    space: Space,
    constraints: Sequence[Callable[[Candidate], bool]] = (),
    settings: EvolutionSettings = EvolutionSettings(),
) -> list[GenerationStats]:
    """Search a hyperparameter space, evaluating each generation's new candidates concurrently on Spark.

    A candidate that violates a constraint, or whose evaluation fails, ranks last.
    """
    rng = np.random.default_rng(settings.seed)
    sign = 1 if settings.minimize else -1

    def evaluate_cost(genes: np.ndarray) -> float:
        candidate = candidate_at(space, genes)
        try:
            cost = (
                sign * fitness_fn(candidate)
                if all(check(candidate) for check in constraints)
                else math.inf
            )
        except Exception as error:
            logger.warning("Candidate %s failed: %s", candidate, error)
            return math.inf
        return cost if math.isfinite(cost) else math.inf

    genes, costs, history = rng.random((settings.population, len(space))), [], []
    for generation in range(settings.max_generations):
        costs = np.array(
            [
                *costs,
                *run_concurrently(
                    spark,
                    (partial(evaluate_cost, child) for child in genes[len(costs) :]),
                ),
            ]
        )
        order = np.argsort(costs, kind="stable")
        genes, costs = genes[order], costs[order]
        finite_costs = costs[np.isfinite(costs)]
        if not finite_costs.size:
            raise RuntimeError("Every candidate of the first generation failed")
        fitness_stats = (
            sign * float(cost)
            for cost in (
                finite_costs[0],
                np.clip(finite_costs.mean(), finite_costs[0], finite_costs[-1]),
                finite_costs[-1],
            )
        )
        diversity = float((genes - genes[0]).std(axis=0).mean())
        history.append(
            GenerationStats(
                generation, *fitness_stats, diversity, candidate_at(space, genes[0])
            )
        )
        if _has_stalled(history, settings):
            break
        offspring = _generate_offspring(
            genes, costs, settings, generation / settings.max_generations, rng
        )
        genes, costs = (
            np.vstack([genes[: settings.survivors], offspring]),
            costs[: settings.survivors],
        )
    return history


def _has_stalled(
    history: Sequence[GenerationStats], settings: EvolutionSettings
) -> bool:
    if len(history) <= settings.patience:
        return False
    previous_best = history[-1 - settings.patience].best_fitness
    current_best = history[-1].best_fitness
    return math.isclose(previous_best, current_best, rel_tol=settings.tolerance)


def _generate_offspring(
    genes: np.ndarray,
    costs: np.ndarray,
    settings: EvolutionSettings,
    progress: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Generate offspring as points in the unit hypercube. The population must be sorted from best to worst."""
    shape = n_offspring, n_genes = (
        settings.population - settings.survivors,
        genes.shape[1],
    )
    parents_a, parents_b = genes[
        rng.choice(
            len(genes),
            (2, n_offspring),
            p=_compute_selection_probabilities(costs, settings.selection),
        )
    ]

    if settings.crossover == "uniform":
        crossover_mask = rng.random(shape) < 0.5
    else:
        crossover_points = rng.integers(
            0,
            n_genes + 1,
            (1 if settings.crossover == "one_point" else 2, n_offspring, 1),
        )
        crossover_mask = (np.arange(n_genes) >= crossover_points).sum(axis=0) == 1
    offspring = np.where(crossover_mask, parents_b, parents_a)

    if settings.mutation == "uniform":
        mutated_genes = rng.random(shape)
    else:
        sigma = 0.1 * (1 - progress if settings.mutation == "adaptive" else 1)
        mutated_genes = np.clip(offspring + rng.normal(0, sigma, shape), 0, 1)
    return np.where(
        rng.random(shape) < settings.mutation_rate, mutated_genes, offspring
    )


def _compute_selection_probabilities(costs: np.ndarray, strategy: str) -> np.ndarray:
    """Return each candidate's probability of being selected as a parent, given costs sorted from best to worst."""
    reverse_ranks = np.arange(len(costs), 0, -1.0)
    if strategy == "tournament":
        # Proportional to the probability of winning a tournament of three randomly sampled candidates.
        weights = reverse_ranks**3 - (reverse_ranks - 1) ** 3
    elif strategy == "rank":
        weights = reverse_ranks
    else:
        weights = np.maximum(costs[np.isfinite(costs)].max() - costs, 0) + 1e-12
    return weights / weights.sum()
