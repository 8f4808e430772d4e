"""Transform job that builds staging views and mart tables from the raw tables."""

from collections.abc import Callable, Sequence
from functools import partial

from touchline.models import marts, staging
from touchline.models.staging import MENS_RULES, Rules
from touchline.operators.actions import DEFAULT_THREADS, run_concurrently
from touchline.schemas import RAW_TABLES
from touchline.sources.warehouse import BRONZE, GOLD, SILVER, Run, Warehouse

# Marts read staged matches through this view, which represents duplicates as weights, not rows.
WEIGHTED_MATCHES = "stg_weighted_matches"

# Maps each model to its builder and inputs. Views must be listed after their dependencies.
VIEWS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "stg_tournaments": (staging.tournaments_view, ("tournaments",)),
    "stg_matches": (staging.matches_view, ("matches", "stg_tournaments")),
    WEIGHTED_MATCHES: (staging.weighted_matches_view, ("matches", "stg_tournaments")),
    "stg_goals": (staging.goals_view, ("goals", "matches", "stg_tournaments")),
    "stg_players": (lambda players, rules: staging.players_view(players), ("players",)),
}
TABLES: dict[str, tuple[Callable, tuple[str, ...]]] = {
    marts.WINNERS_MART: (marts.winners, ("stg_tournaments",)),
    marts.HOSTS_MART: (marts.host_performance, ("stg_tournaments", WEIGHTED_MATCHES)),
    marts.TEAMS_MART: (marts.team_performance, (WEIGHTED_MATCHES,)),
    marts.SCORERS_MART: (marts.top_scorers, ("goals", WEIGHTED_MATCHES)),
}

STANDARD_MODELS = ("stg_tournaments", "stg_matches", *marts.MARTS)


def get_layer(name: str) -> str:
    """Return the warehouse layer of a raw table or model."""
    for layer, names in ((BRONZE, RAW_TABLES), (SILVER, VIEWS), (GOLD, TABLES)):
        if name in names:
            return layer
    raise ValueError(f"unknown table or model: {name}")


def _resolve_dependencies(names: Sequence[str]) -> set[str]:
    required = {name for name in names if get_layer(name) != BRONZE}
    if "stg_matches" in required:
        required.add(WEIGHTED_MATCHES)
    return required.union(
        *[_resolve_dependencies((VIEWS | TABLES)[name][1]) for name in required]
    )


def build(
    warehouse: Warehouse,
    models: Sequence[str] = STANDARD_MODELS,
    rules: Rules = MENS_RULES,
    run_id: str | Run | None = None,
    threads: int = DEFAULT_THREADS,
) -> None:
    """Define the views and replace the marts in `models`, including their upstream views.

    A failing view stops the job before any mart is modified. A failing mart keeps its previous rows
    and fails the job. Cached reads of a mart are refreshed as soon as it is replaced.
    """
    required = _resolve_dependencies(models)
    for name, (build_query, inputs) in VIEWS.items():
        if name in required:
            input_names = [
                warehouse.require(get_layer(source), source) for source in inputs
            ]
            warehouse.define_view(SILVER, name, build_query(*input_names, rules=rules))

    selected_marts = {name: model for name, model in TABLES.items() if name in required}
    sources = {source for _, inputs in selected_marts.values() for source in inputs}
    source_dfs = {
        source: warehouse.read(get_layer(source), source) for source in sources
    }
    with warehouse.run(run_id, "build", rules) as run:
        writes = {
            name: partial(
                warehouse.replace, GOLD, name, model(*map(source_dfs.get, inputs)), run
            )
            for name, (model, inputs) in selected_marts.items()
        }
        run_concurrently(warehouse.spark, writes, threads)
