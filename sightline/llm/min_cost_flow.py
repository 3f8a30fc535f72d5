"""Minimum-cost flow solver for the transportation problem."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that routes all supply at minimum cost, using successive shortest paths.

    Amounts are integers, and ``costs[i, j]`` is the unit cost from source i to sink j. Path costs never
    decrease, so all direct edges that cost the same as the last path are saturated without another search.
    With few distinct costs, thousands of sources and sinks need only a few searches.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"Capacities of {capacities.sum()} in all can't take {supplies.sum()}."
        )
    excess = supplies.astype(np.int64)
    residual = capacities.astype(np.int64)
    flow = np.zeros(costs.shape, np.int64)
    while excess.any():
        sources, sinks = _cheapest_path(excess > 0, residual > 0, flow > 0, costs)
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(excess[sources[-1]], residual[sinks[0]], *flow[reverse_edges])
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[sources[-1]] -= bottleneck
        residual[sinks[0]] -= bottleneck
        path_cost = costs[sources, sinks].sum() - costs[reverse_edges].sum()
        _saturate_edges(costs == path_cost, excess, residual, flow)
    return flow


def _saturate_edges(
    edge_mask: np.ndarray, excess: np.ndarray, residual: np.ndarray, flow: np.ndarray
) -> None:
    """Saturate the masked edges, updating ``flow``, ``excess`` supply and ``residual`` capacity in place."""
    for source in np.flatnonzero(
        (excess > 0) & (edge_mask & (residual > 0)).any(axis=1)
    ):
        sinks = np.flatnonzero(edge_mask[source] & (residual > 0))
        amounts = np.diff(
            np.minimum(np.cumsum(residual[sinks]), excess[source]), prepend=0
        )
        flow[source, sinks] += amounts
        residual[sinks] -= amounts
        excess[source] -= amounts.sum()


def _cheapest_path(
    has_supply: np.ndarray, has_room: np.ndarray, in_use: np.ndarray, costs: np.ndarray
) -> tuple[list[int], list[int]]:
    """Find the cheapest augmenting path with Bellman-Ford and return its sources and sinks in reverse order.

    An edge that is ``in_use`` can be traversed backwards at negated cost.
    """
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_room), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_room), -1)
    while _relax(source_dist[:, None] + costs, sink_dist, prev_source):
        _relax(np.where(in_use, sink_dist - costs, np.inf).T, source_dist, prev_sink)
    sources = []
    sinks = []
    sink = np.where(has_room, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(prev_source[sink])
        sink = prev_sink[sources[-1]]
    return sources, sinks


def _relax(
    candidates: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
) -> bool:
    """Relax each distance in place against its column of candidates, and return whether any improved."""
    improved = candidates.min(axis=0) < distances
    distances[improved], predecessors[improved] = (
        candidates.min(axis=0)[improved],
        candidates.argmin(axis=0)[improved],
    )
    return bool(improved.any())
