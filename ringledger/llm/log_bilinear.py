"""A log-bilinear language model over symbol IDs, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(2012). The predicted vector is the position-weighted sum of the context embeddings. A symbol's
score is the dot product of its embedding with that vector, plus a bias. Training only discriminates
the target symbol from a few noise samples drawn from the unigram distribution, so it never
normalizes over all symbols. Scoring normalizes exactly, using matrix products: one for all
two-symbol contexts at once, or otherwise one per batch of distinct contexts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Marks the end of a document and pads the context before its start.
END_SYMBOL = 0

# Batch sizes chosen so that working arrays fit in the CPU cache.
_CONTEXTS_AT_ONCE = 64
_PAIR_ROWS_AT_ONCE = 256
_TOKENS_AT_ONCE = 4096
# A table of all pairs of this many symbols takes 64 MB.
_MOST_PAIRED_SYMBOLS = 4096


@dataclass(frozen=True)
class NetworkConfig:
    """Model size and training hyperparameters."""

    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    batch_tokens: int = 2048
    learning_rate: float = 0.1
    seed: int = 0


class LogBilinear:
    """A log-bilinear model whose weights are views into one flat ``parameters`` vector.

    The flat layout makes replicas easy to average. Scores are offsets from the log ``unigram``
    probabilities, so training starts from the unigram distribution.
    """

    def __init__(
        self,
        config: NetworkConfig,
        unigram: np.ndarray,
        parameters: np.ndarray | None = None,
    ):
        self._network = config
        self._unigram = unigram
        n_symbols, dim = len(unigram), config.dimensions
        offsets = np.cumsum(
            [n_symbols * dim, n_symbols * dim, config.context * dim, n_symbols]
        )
        self.parameters = np.zeros(offsets[-1], np.float32)
        *matrices, self._bias = np.split(self.parameters, offsets[:-1])
        self._inputs, self._outputs, self._distances = (
            m.reshape(-1, dim) for m in matrices
        )
        if parameters is None:
            rng = np.random.default_rng(config.seed)
            self.parameters[: offsets[1]] = rng.normal(0, 0.05, offsets[1])
            self._distances[:] = 1 / np.arange(1, config.context + 1)[:, None]
        else:
            self.parameters[:] = parameters
        per_symbol_params = ("inputs", "outputs", "bias")
        self._squares = {
            name: np.ones(n_symbols, np.float32) for name in per_symbol_params
        }
        self._squares["distances"] = np.ones(config.context, np.float32)

    def train(self, symbols: np.ndarray, rng: np.random.Generator) -> None:
        """Train one shuffled epoch on concatenated documents, each ending in ``END_SYMBOL``."""
        vars(self).pop("_pair_totals", None)
        group_size = self._network.noise_samples
        # Each group of k tokens shares k noise samples. Sharing across larger groups would sample
        # rare symbols too infrequently to keep their scores low.
        groups = np.resize(
            rng.permutation(len(symbols)), (-(-len(symbols) // group_size), group_size)
        )
        noise_counts = rng.multinomial(groups.size, self._unigram)
        noise = rng.permutation(
            np.arange(len(noise_counts), dtype=symbols.dtype).repeat(noise_counts)
        )
        contexts = self._contexts(symbols)
        noise = noise.reshape(groups.shape)
        for group_slice in _slices(
            len(groups), -(-self._network.batch_tokens // group_size)
        ):
            batch = groups[group_slice].ravel()
            self._step(contexts[:, batch], symbols[batch], noise[group_slice])

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given its context within the document."""
        contexts = self._contexts(symbols)
        log_probs = np.log(self._priors())[symbols] - np.log(
            self._totals(contexts), dtype=float
        )
        for batch in _slices(len(symbols), _TOKENS_AT_ONCE):
            predicted = self._predict(self._inputs.take(contexts[:, batch], 0))
            target_vectors = self._outputs.take(symbols[batch], 0)
            log_probs[batch] += np.einsum("td,td->t", predicted, target_vectors)
        return log_probs

    def _priors(self) -> np.ndarray:
        return (np.exp(self._bias) * self._unigram).astype(np.float32)

    def _totals(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's normalizer: the sum of all unnormalized symbol probabilities."""
        if len(contexts) == 2 and len(self._unigram) <= _MOST_PAIRED_SYMBOLS:
            return self._pair_totals[contexts[0], contexts[1]]
        unique_contexts, inverse = _deduplicate_contexts(contexts, len(self._unigram))
        predicted = self._predict(self._inputs[unique_contexts])
        priors = self._priors()
        outputs = self._outputs.T.copy()
        normalizers = np.empty(len(predicted))
        for rows in _slices(len(predicted), _CONTEXTS_AT_ONCE):
            scores = predicted[rows] @ outputs
            normalizers[rows] = np.exp(scores, out=scores) @ priors
        return normalizers[inverse]

    @cached_property
    def _pair_totals(self) -> np.ndarray:
        """Normalizers for all two-symbol contexts.

        A score has one term per context symbol, so its exponential splits into two factors.
        Summing their product over all symbols is a matrix multiplication.
        """
        lag1_vectors, lag2_vectors = (
            self._inputs * weights for weights in self._distances
        )
        lag2_factors = self._outputs @ lag2_vectors.T
        np.exp(lag2_factors, out=lag2_factors)
        lag2_factors *= self._priors()[:, None]
        normalizers = np.empty_like(lag2_factors)
        for rows in _slices(len(lag1_vectors), _PAIR_ROWS_AT_ONCE):
            normalizers[rows] = (
                np.exp(lag1_vectors[rows] @ self._outputs.T) @ lag2_factors
            )
        return normalizers

    def _contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Build contexts: row ``d`` lags ``symbols`` by ``d + 1``, padded with ``END_SYMBOL``."""
        contexts = np.full(
            (self._network.context, len(symbols)), END_SYMBOL, symbols.dtype
        )
        contexts[0, 1:] = symbols[:-1]
        for row in range(1, len(contexts)):
            contexts[row, 1:] = np.where(
                contexts[0, 1:] == END_SYMBOL, END_SYMBOL, contexts[row - 1, :-1]
            )
        return contexts

    def _predict(self, context_vectors: np.ndarray) -> np.ndarray:
        return np.einsum("ctd,cd->td", context_vectors, self._distances)

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> None:
        """Take a gradient ascent step on the NCE objective. ``noise`` has one row per group."""
        context_vectors = self._inputs.take(contexts, axis=0)
        target_vectors = self._outputs.take(targets, axis=0)
        noise_vectors = self._outputs.take(noise, axis=0)
        predicted = self._predict(context_vectors)
        # The unigram term of the score cancels with the noise probability.
        logit_bias = self._bias - np.float32(np.log(len(noise)))
        target_error = _sigmoid(
            -np.einsum("td,td->t", predicted, target_vectors) - logit_bias[targets]
        )
        grouped = predicted.reshape(noise_vectors.shape)
        noise_error = _sigmoid(
            noise_vectors @ grouped.mT + logit_bias[noise][:, :, None]
        )

        grad_predicted = target_error[:, None] * target_vectors - (
            noise_error.mT @ noise_vectors
        ).reshape(target_vectors.shape)
        output_ids = np.append(targets, noise)
        grad_noise = -(noise_error @ grouped).reshape(target_vectors.shape)
        grad_outputs = np.vstack([target_error[:, None] * predicted, grad_noise])
        grad_inputs = (grad_predicted * self._distances[:, None]).reshape(
            -1, grad_predicted.shape[1]
        )
        grad_distances = np.einsum("ctd,td->cd", context_vectors, grad_predicted)
        self._climb("outputs", self._outputs, output_ids, grad_outputs)
        self._climb(
            "bias",
            self._bias[:, None],
            output_ids,
            np.append(target_error, -noise_error.sum(2))[:, None],
        )
        self._climb("inputs", self._inputs, contexts.ravel(), grad_inputs)
        self._climb(
            "distances", self._distances, np.arange(len(contexts)), grad_distances
        )

    def _climb(
        self, name: str, weights: np.ndarray, rows: np.ndarray, grads: np.ndarray
    ) -> None:
        """Apply a row-wise AdaGrad update, summing the gradients of duplicate rows."""
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        rows = rows[starts]
        grads = np.add.reduceat(grads.take(order, axis=0), starts)
        accumulator = self._squares[name]
        accumulator[rows] += np.einsum("rd,rd->r", grads, grads) / grads.shape[1]
        weights[rows] += (
            grads * (self._network.learning_rate / np.sqrt(accumulator[rows]))[:, None]
        )


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 30)))


def _deduplicate_contexts(
    contexts: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique contexts and each token's index into them."""
    inverse = np.zeros(contexts.shape[1], np.int64)
    for row in contexts:
        encoded = pa.array(inverse * n_symbols + row).dictionary_encode()
        inverse = encoded.indices.to_numpy().astype(np.int64)
    unique_contexts = np.empty(
        (len(contexts), inverse.max(initial=-1) + 1), contexts.dtype
    )
    unique_contexts[:, inverse] = contexts
    return unique_contexts, inverse
