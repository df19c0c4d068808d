"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

In addition to the linear chain of adjacent tokens, skip edges connect a hub node to all mentions of the same entity.
All chain edges share one potential table, and all skip edges share another. A mention with informative context can
therefore propagate its label, in two hops, to ambiguous mentions. Repeated mentions are not independent evidence: for
each label, a hub pools its strongest incoming message with the mean of the rest and sends the result to all mentions.
This prevents uninformative mentions, however many, from outweighing an informative one or accumulating evidence for
a label. Arrays indexed by label and node have one row per label.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from boxsift.llm.batches import run_start_mask

TOLERANCE = 1e-3

_UNDAMPED_SWEEPS = 20
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.002
_INITIAL_DISAGREEMENT = -8
# Cap on the total training weight of a hub's mentions, so that one frequent value cannot dominate the gradient.
_MAX_COUNTED_MENTIONS = 2


class Graph(NamedTuple):
    """The token and hub nodes of several concatenated texts.

    ``features`` has one row of feature IDs per template. Nodes ``i`` and ``i + 1`` are adjacent unless ``i`` is in
    ``breaks``. Skip edges connect the hubs in ``earlier``, sorted in ascending order, to distinct nodes in ``later``.
    """

    features: np.ndarray
    breaks: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


class Weights(NamedTuple):
    """Log potentials: unary (feature by label), and pairwise (label by label) for chain edges and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return each node's label probabilities, iterating until no relative message change exceeds ``TOLERANCE``."""
    return _propagate_beliefs(graph, weights)[0]


def train(
    examples: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int,
) -> Weights:
    """Maximise the likelihood of the given labels with AdaGrad, estimating expected counts from the beliefs."""
    weights = Weights(
        *(
            np.zeros((size, n_labels), np.float32)
            for size in (n_features, n_labels, n_labels)
        )
    )
    weights.skip[~np.eye(n_labels, dtype=bool)] = _INITIAL_DISAGREEMENT
    accumulators = [np.full_like(param, 0.1) for param in weights]
    for graph, labels in [*examples] * epochs:
        for param, accumulator, gradient in zip(
            weights, accumulators, _gradient(graph, labels, weights)
        ):
            gradient -= _WEIGHT_DECAY * param
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return weights


def _propagate_beliefs(graph: Graph, weights: Weights) -> tuple[np.ndarray, ...]:
    """Return the beliefs, the forward and backward messages, and the cavity beliefs at both ends of each skip edge.

    A cavity belief excludes the message from the edge itself. Messages can oscillate on a loopy graph, so later
    sweeps are damped with a decreasing step size. The sum of the step sizes diverges.
    """
    chain = np.exp(weights.chain)
    skip = np.exp(weights.skip)
    # Preallocate and reuse the per-node buffers: allocation costs more than the arithmetic on them.
    local, forward, backward, belief, outgoing = np.ones(
        (5, len(chain), graph.features.shape[1]), chain.dtype
    )
    local[:] = _unary_scores(graph, weights)
    local -= local.max(axis=0)
    np.exp(local.clip(-30, 0, out=local), out=local)
    is_start = run_start_mask(graph.earlier)
    starts = np.flatnonzero(is_start)
    hub_index = np.cumsum(is_start) - 1
    hubs = graph.earlier[is_start]
    n_others = np.diff(starts, append=len(is_start)) - 1
    hub_unary = local.take(hubs, axis=1)
    mention_unary = local.take(graph.later, axis=1)
    pooled = np.ones_like(hub_unary)
    from_hub = np.ones_like(mention_unary)

    def compute_chain_messages(
        potentials: np.ndarray, messages: np.ndarray, senders: slice
    ) -> np.ndarray:
        np.matmul(potentials, np.multiply(local, messages, out=belief), out=outgoing)
        target = _normalise(outgoing)[:, senders]
        target[:, graph.breaks] = 1
        return target

    def compute_beliefs(nodes: np.ndarray) -> np.ndarray:
        return (
            local.take(nodes, axis=1)
            * forward.take(nodes, axis=1)
            * backward.take(nodes, axis=1)
        )

    for sweep in count(1):
        step = min(1, _UNDAMPED_SWEEPS / sweep)
        changes = [
            _update_messages(
                forward[:, 1:],
                compute_chain_messages(chain.T, forward, slice(None, -1)),
                step,
            ),
            _update_messages(
                backward[:, :-1],
                compute_chain_messages(chain, backward, slice(1, None)),
                step,
            ),
        ]

        mention_cavity = _normalise(compute_beliefs(graph.later) / from_hub)
        to_hub = skip @ mention_cavity
        to_hub = to_hub / to_hub[0]
        hub_odds = _pool_hub_odds(to_hub, starts, n_others)
        hub_cavity = _normalise(
            (compute_beliefs(hubs) / pooled * hub_odds).take(hub_index, axis=1) / to_hub
        )
        changes += [
            _update_messages(pooled, hub_odds, step),
            _update_messages(from_hub, _normalise(skip.T @ hub_cavity), step),
        ]
        local[:, graph.later] = mention_unary
        local[:, hubs] = hub_unary * pooled
        local[:, graph.later] *= from_hub
        if not max(changes) > TOLERANCE:
            local *= forward
            local *= backward
            return _normalise(local), forward, backward, hub_cavity, mention_cavity


def _unary_scores(graph: Graph, weights: Weights) -> np.ndarray:
    """Sum each node's feature weights for every label."""
    scores = weights.unary.take(graph.features[0], axis=0)
    for feature_ids in graph.features[1:]:
        scores += weights.unary.take(feature_ids, axis=0)
    return scores.T


def _update_messages(messages: np.ndarray, target: np.ndarray, step: float) -> float:
    """Move ``messages`` towards ``target`` in place, interpolating by the fraction ``step`` in log space.

    Returns the largest relative change. Overwrites ``target``.
    """
    factors = np.divide(target, messages, out=target)
    if step < 1:
        factors **= step
    messages *= factors
    return max(factors.max(initial=1), 1 / factors.min(initial=1)) - 1


def _pool_hub_odds(
    odds: np.ndarray, starts: np.ndarray, n_others: np.ndarray
) -> np.ndarray:
    """For each label and hub, multiply the maximum odds over its edges by the mean of the remaining odds, if any."""
    max_odds = np.maximum.reduceat(odds, starts, axis=1)
    others_sum = np.add.reduceat(odds, starts, axis=1, dtype=np.float64) - max_odds
    return max_odds * np.where(
        n_others > 0, others_sum / np.maximum(n_others, 1), 1
    ).astype(odds.dtype)


def _gradient(
    graph: Graph, labels: np.ndarray, weights: Weights
) -> tuple[np.ndarray, ...]:
    """Compute the log-likelihood gradient as observed minus expected counts."""
    beliefs, forward, backward, hub_cavity, mention_cavity = _propagate_beliefs(
        graph, weights
    )
    one_hot = np.eye(len(beliefs), dtype=np.float32)[:, labels]
    feature_ids = graph.features.ravel().astype(np.intp)
    n_templates = len(graph.features)
    node_weight = np.ones(len(labels))
    node_weight[graph.later] = np.minimum(
        1, _MAX_COUNTED_MENTIONS / np.bincount(graph.earlier)[graph.earlier]
    )
    errors = (one_hot - beliefs) * node_weight
    unary = [
        np.bincount(feature_ids, np.tile(error, n_templates), len(weights.unary))
        for error in errors
    ]

    def edge_gradient(
        param: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        cavity_a: np.ndarray,
        cavity_b: np.ndarray,
    ) -> np.ndarray:
        potential = np.exp(param)
        totals = (cavity_a * (potential @ cavity_b)).sum(axis=0)
        return (one_hot[:, a] * node_weight[b]) @ one_hot[:, b].T - potential * (
            (cavity_a * node_weight[b] / totals) @ cavity_b.T
        )

    left = np.delete(np.arange(len(labels) - 1), graph.breaks)
    left_cavity = _normalise((beliefs / backward)[:, left])
    right_cavity = _normalise((beliefs / forward)[:, left + 1])
    chain = edge_gradient(weights.chain, left, left + 1, left_cavity, right_cavity)
    skip = edge_gradient(
        weights.skip, graph.earlier, graph.later, hub_cavity, mention_cavity
    )
    return np.transpose(unary), chain, skip + skip.T


def _normalise(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(axis=0)
    return values
