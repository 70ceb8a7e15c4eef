"""Minimum-cost flow from suppliers to receivers using successive shortest paths."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow matrix from suppliers (rows) to receivers (columns).

    Amounts and unit costs must be non-negative integers. All supply is allocated.
    """
    supplies, residual_capacity = np.array(supplies, np.int64), np.array(
        capacities, np.int64
    )
    if supplies.sum() > residual_capacity.sum():
        raise ValueError(
            f"The capacities hold {residual_capacity.sum()}, but {supplies.sum()} are needed."
        )
    flow = np.zeros(costs.shape, np.int64)

    def augment_flow(forward: tuple, backward: tuple) -> None:
        supplier, receiver = forward[0][-1], forward[1][0]
        amount = min(supplies[supplier], residual_capacity[receiver], *flow[backward])
        flow[forward] += amount
        flow[backward] -= amount
        supplies[supplier] -= amount
        residual_capacity[receiver] -= amount

    # A zero-cost edge is already a shortest path, so it needs no search.
    for supplier, receiver in np.argwhere(costs == 0):
        augment_flow(([supplier], [receiver]), ([], []))
    while supplies.any():
        suppliers, receivers = _shortest_path(
            flow, costs, supplies > 0, residual_capacity > 0
        )
        augment_flow((suppliers, receivers), (suppliers[:-1], receivers[1:]))
    return flow


def _shortest_path(
    flow: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Find the cheapest residual path with Bellman-Ford and return its forward edges, last first.

    Consecutive forward edges are linked by a backward edge, which cancels existing flow and has
    the negated cost.
    """
    supplier_dist = np.where(has_supply, 0.0, np.inf)
    receiver_dist = np.full(len(has_capacity), np.inf)
    prev_receiver = np.full(len(has_supply), -1)
    prev_supplier = np.full(len(has_capacity), -1)
    backward_costs = np.where(flow > 0, -costs, np.inf).T
    while _relax(supplier_dist, costs, receiver_dist, prev_supplier):
        _relax(receiver_dist, backward_costs, supplier_dist, prev_receiver)

    suppliers, receivers = [], []
    receiver = int(np.where(has_capacity, receiver_dist, np.inf).argmin())
    while receiver >= 0:
        receivers.append(receiver)
        suppliers.append(prev_supplier[receiver])
        receiver = prev_receiver[suppliers[-1]]
    return suppliers, receivers


def _relax(
    src_dist: np.ndarray, costs: np.ndarray, dst_dist: np.ndarray, prev: np.ndarray
) -> bool:
    new_dist = src_dist[:, None] + costs
    shorter = new_dist.min(axis=0) < dst_dist
    dst_dist[shorter], prev[shorter] = (
        new_dist.min(axis=0)[shorter],
        new_dist.argmin(axis=0)[shorter],
    )
    return bool(shorter.any())
