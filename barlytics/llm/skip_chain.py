"""A skip-chain conditional random field (CRF), with loopy belief propagation and training.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004). Chain
edges connect adjacent tokens and skip edges connect repeated mentions. All edges of one kind share
a potential that rewards equal labels at both endpoints. Skip edges introduce cycles, so marginals
are approximated by passing messages along all edges for a fixed number of sweeps.
"""

from dataclasses import dataclass

import numpy as np

from barlytics.llm.descent import minimize_adam

NUM_SWEEPS = 14
# Fraction of the previous message retained in each update. Without it, beliefs oscillate in cycles.
DAMPING = 0.3
NUM_STEPS = 80
LEARNING_RATE = 0.6
L2_PENALTY = 0.02


@dataclass(frozen=True)
class Graph:
    """Token features and edges for any number of documents.

    `features[template, token]` indexes the weights and `values[template, token]` scales them.
    `edges[:, edge]` holds the two endpoint tokens, and `edge_kinds[edge]` selects their potential.
    """

    features: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with `weights[label, feature]` and one equal-label log-potential per edge kind."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(
        self, graph: Graph, sweeps: int = NUM_SWEEPS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `probabilities[label, token]` and each edge's probability of equal labels."""
        unary_scores = (self.weights.take(graph.features, axis=1) * graph.values).sum(
            axis=1
        )
        senders = graph.edges.ravel()
        receivers = graph.edges[::-1].ravel()
        edge_strengths = np.expm1(self.couplings)[graph.edge_kinds]
        beliefs, messages = unary_scores, np.zeros((len(unary_scores), len(senders)))
        for _ in range(sweeps):
            # Cavity distribution: the sender's belief excluding the message from the receiver.
            cavity_probs = _softmax(
                beliefs.take(senders, 1) - np.roll(messages, len(edge_strengths), 1)
            )
            messages = DAMPING * messages + (1 - DAMPING) * np.log1p(
                np.tile(edge_strengths, 2) * cavity_probs
            )
            beliefs = unary_scores + [
                np.bincount(receivers, label_messages, unary_scores.shape[1])
                for label_messages in messages
            ]
        cavity_agreement = (
            cavity_probs[:, : len(edge_strengths)]
            * cavity_probs[:, len(edge_strengths) :]
        ).sum(axis=0)
        return _softmax(beliefs), (1 + edge_strengths) * cavity_agreement / (
            1 + edge_strengths * cavity_agreement
        )

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        max_weights: np.ndarray,
        n_edge_kinds: int,
    ) -> "SkipChainCrf":
        """Fit the model by maximising the label likelihood, as approximated by belief propagation.

        `max_weights[label, feature]` is the upper bound on each weight. Weights for label 0 stay
        at 0, and couplings are constrained to be non-negative.
        """
        one_hot_labels = labels == np.arange(len(max_weights))[:, None]
        observed_agreement = labels[graph.edges[0]] == labels[graph.edges[1]]
        features = graph.features.ravel()

        def build_model(params: np.ndarray) -> SkipChainCrf:
            return cls(
                params[: max_weights.size].reshape(max_weights.shape),
                params[max_weights.size :],
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            probabilities, expected_agreement = build_model(params).marginals(graph)
            errors = probabilities - one_hot_labels
            errors[0] = 0
            weight_grads = [
                np.bincount(
                    features, (graph.values * error).ravel(), max_weights.shape[1]
                )
                for error in errors
            ]
            coupling_grads = np.bincount(
                graph.edge_kinds, expected_agreement - observed_agreement, n_edge_kinds
            )
            return np.concatenate([*weight_grads, coupling_grads]) + L2_PENALTY * params

        lower_bounds = np.r_[np.full(max_weights.size, -np.inf), np.zeros(n_edge_kinds)]
        upper_bounds = np.r_[max_weights.ravel(), np.full(n_edge_kinds, np.inf)]
        return build_model(
            minimize_adam(
                compute_gradient,
                np.zeros(len(lower_bounds)),
                NUM_STEPS,
                LEARNING_RATE,
                lower_bounds,
                upper_bounds,
            )
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
