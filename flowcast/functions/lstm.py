"""NumPy LSTM kernels that run inside a Spark task: two peephole LSTM layers and a linear output layer.

A network is stored as one flat weight vector. Each layer with ``d`` inputs and ``u`` units holds W (d x 4u),
U (u x 4u), b (4u) and the three peepholes (u each); the 4u columns are the input, forget and output gates and the
candidate. The output weights and the output bias come last.

A single station's matrices are too small to saturate a core, so the functions operate on a *stack* of equally sized
networks, one per row of ``weights``. The networks in a stack are computed independently of each other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Units = tuple[int, int]

RMSPROP_DECAY = 0.95
RMSPROP_EPSILON = 1e-8

# Batch sizes in cells (networks x windows x units), weights and other values: large enough to amortise NumPy call
# overhead, and small enough to fit in a core's cache.
_CELLS_PER_BATCH = 4096
_SCORING_CELLS_PER_BATCH = 8192
_TRAINING_CELLS_PER_BATCH = 24576
_VALUES_PER_BATCH = 65536
_WEIGHTS_PER_BATCH = 65536
_TRAINING_WEIGHTS_PER_BATCH = 1_000_000
_CACHE_LINE_BYTES = 64
# NumPy requests huge pages for a block this large, which speeds up both allocation and access.
_BLOCK_BYTES = 32 * 2**20


def weight_count(units: Units) -> int:
    """Return the length of the weight vector for a network with these layer sizes."""
    units1, units2 = units
    return (
        4 * units1 * (units1 + 2)
        + 3 * units1
        + 4 * units2 * (units1 + units2 + 1)
        + 4 * units2
        + 1
    )


def init_weights(units: Units, seed: int) -> np.ndarray:
    """Return Xavier-normal weights for one network. Forget gate biases are 1 and all other biases are 0."""
    rng, parts = np.random.RandomState(seed), []
    for d, u in zip((1, units[0]), units):
        stddev = math.sqrt(2 / (d + 2 * u))
        biases = np.repeat([0, 1, 0, 0], u)
        parts += [
            rng.normal(0, stddev, (d + u) * 4 * u),
            biases,
            rng.normal(0, stddev, 3 * u),
        ]
    parts += [rng.normal(0, math.sqrt(2 / (units[1] + 1)), units[1]), [0]]
    return np.concatenate(parts).astype(np.float32)


def networks_per_stack(units: Units, windows: int, training: bool = False) -> int:
    """Return the preferred stack size when each network processes ``windows`` windows at a time."""
    if training:
        return max(
            1,
            min(
                _TRAINING_CELLS_PER_BATCH // (windows * sum(units)),
                _TRAINING_WEIGHTS_PER_BATCH // weight_count(units),
            ),
        )
    return max(1, _CELLS_PER_BATCH // (windows * sum(units)))


class _ArenaAllocator:
    """Allocates uninitialised buffers from blocks of at least ``block_bytes``, which are reused after ``rewind``.

    Buffers are cache-line aligned, which cuts the run time of small matrix products by a third.
    """

    def __init__(self, dtype: np.dtype, block_bytes: int = 0) -> None:
        self.dtype = dtype
        self.block_bytes = block_bytes
        self.blocks = []
        self.free = []

    def take(self, *shape: int) -> np.ndarray:
        n_bytes = math.prod(shape) * self.dtype.itemsize
        k = next(
            (k for k, remaining in enumerate(self.free) if len(remaining) >= n_bytes),
            len(self.free),
        )
        if k == len(self.free):
            raw = np.empty(max(n_bytes, self.block_bytes) + _CACHE_LINE_BYTES, np.uint8)
            self.blocks.append(raw[-raw.ctypes.data % _CACHE_LINE_BYTES :])
            self.free.append(self.blocks[k])
        buffer, self.free[k] = (
            self.free[k][:n_bytes],
            self.free[k][n_bytes + -n_bytes % _CACHE_LINE_BYTES :],
        )
        return buffer.view(self.dtype).reshape(shape)

    def rewind(self) -> _ArenaAllocator:
        self.free = list(self.blocks)
        return self


def _split_evenly(count: int, most: int) -> list[slice]:
    """Split ``count`` items into the fewest slices of near-equal length, each no longer than ``max(1, most)``."""
    n_slices = math.ceil(count / max(1, most))
    return [
        slice(k * count // n_slices, (k + 1) * count // n_slices)
        for k in range(n_slices)
    ]


# Number of bias rows in each of a network's five parameter arrays: each layer's matrix and peepholes, then the output
# weights. Bias rows come last in the packed layout and first in the unpacked one.
_BIAS_ROWS = (1, 0, 1, 0, 1)


def _unpack_weights(
    weights: np.ndarray, units: Units, arena: _ArenaAllocator | None = None
) -> list[np.ndarray]:
    (units1, units2), arena = units, arena or _ArenaAllocator(weights.dtype)
    shapes = (
        (units1 + 2, 4 * units1),
        (3, units1),
        (units1 + units2 + 1, 4 * units2),
        (3, units2),
        (units2 + 1, 1),
    )
    parts = [arena.take(len(weights), *shape) for shape in shapes]
    segments = np.split(
        weights, np.cumsum([part[0].size for part in parts[:-1]]), axis=1
    )
    for part, segment, bias_rows in zip(parts, segments, _BIAS_ROWS):
        packed = segment.reshape(part.shape)
        weight_rows = part.shape[1] - bias_rows
        part[:, :bias_rows], part[:, bias_rows:] = (
            packed[:, weight_rows:],
            packed[:, :weight_rows],
        )
    return parts


def _pack_weights(parts: Sequence[np.ndarray]) -> np.ndarray:
    segments = (
        segment
        for part, rows in zip(parts, _BIAS_ROWS)
        for segment in (part[:, rows:], part[:, :rows])
    )
    return np.hstack([segment.reshape(len(segment), -1) for segment in segments])


def _view_as_rows(values: np.ndarray) -> np.ndarray:
    """Reshape (networks, time, windows, k) to (networks, time x windows, k)."""
    return values.reshape(len(values), -1, values.shape[-1])


def _view_as_records(values: np.ndarray) -> np.ndarray:
    """View each vector along the last axis as one void record, which NumPy copies several times faster."""
    return values.view(f"V{values.shape[-1] * values.itemsize}")


def _tanh_to_sigmoid(values: np.ndarray, half: np.ndarray) -> None:
    """Convert tanh(x / 2) to sigmoid(x) in place. Unlike the exp formulation, this cannot overflow."""
    values *= half
    values += half


class _LSTMLayer:
    """One LSTM layer for every network in a stack. Reads ``inputs`` and writes hidden states to ``results``.

    Buffers are reused for each batch of windows. Their layout is (time, networks, windows, k), so each time step is
    contiguous and the backward pass can overwrite it with its gradients while it is still in the cache.
    """

    def __init__(
        self,
        matrix: np.ndarray,
        peepholes: np.ndarray,
        results: np.ndarray,
        arena: _ArenaAllocator,
    ) -> None:
        steps, *state_shape = results.shape
        n_networks, n_windows, u = state_shape
        self.u = u
        self.matrix = matrix
        self.peepholes = peepholes
        # Matmul operands at each time step: a constant 1 for the bias, the input, and the previous hidden state.
        operands = arena.take(steps + 1, n_networks, n_windows, matrix.shape[1])
        operands[..., 0], operands[0, ..., -u:] = 1, 0
        self.operands = operands[:-1]
        self.inputs = operands[:-1, ..., 1:-u]
        self.hidden = arena.take(*state_shape)
        self.cells = arena.take(steps + 1, *state_shape)
        self.squashed, self.d_results = arena.take(2, steps, *state_shape)
        self.peeps, self.work, self.spare = (
            arena.take(count, *state_shape) for count in (3, 5, 4)
        )
        # Elementwise operations need each gate contiguous, with the output gate first, whereas matrix products need
        # the four interleaved. The same buffer alternates between the two layouts.
        gates = arena.take(steps, 4, *state_shape)
        self.sums = gates.reshape(steps, n_networks, n_windows, 4 * u)
        self.by_gate = (
            np.arange(n_networks * n_windows * 4).reshape(-1, 4).T[[2, 0, 1, 3]].ravel()
        )
        self.side_by_side = np.argsort(self.by_gate)
        # For products that span all time steps, operands and pre-activations are regrouped by network in small chunks.
        chunk_size = min(n_networks, max(1, _VALUES_PER_BATCH // self.sums[:, 0].size))
        buffers = [
            arena.take(chunk_size, steps, n_windows, size) for size in matrix.shape[1:]
        ]
        self.groups = [
            (s, *(buf[: s.stop - s.start] for buf in buffers))
            for s in _split_evenly(n_networks, chunk_size)
        ]
        # Pad long rows of the transposed recurrent weights so that each is cache-line aligned.
        self.transposed = arena.take(
            n_networks, 4 * u, u + -u % min(u, _CACHE_LINE_BYTES // matrix.itemsize)
        )[..., :u]

        # Creating a view costs about as much as computing with it, so build the per-step views only once.
        gate_rows = gates.reshape(steps, -1, u)
        next_operands = _view_as_records(operands[1:, ..., -u:])
        step_views = list(
            zip(
                *gates.swapaxes(0, 1),
                self.cells,
                self.cells[1:],
                self.squashed,
                self.sums,
                gate_rows,
            )
        )
        self.way_there = list(
            zip(
                step_views,
                gates[:, 1:3],
                gates[:, 1:],
                next_operands,
                _view_as_records(results),
            )
        )
        self.way_back = list(zip(step_views, gates[:, :3], self.d_results))[::-1]

    def forward(self, keep_state: bool) -> None:
        """Run the forward pass from zero state, or from the previous call's state if ``keep_state`` is set."""
        add, multiply, tanh = np.add, np.multiply, np.tanh
        u = self.u
        half = np.array(0.5, self.matrix.dtype)
        hidden = self.hidden
        for chunk, operands, preacts in self.groups:
            operands[:] = self.operands[:, chunk].swapaxes(0, 1)
            np.matmul(
                _view_as_rows(operands)[..., :-u],
                self.matrix[chunk, :-u],
                _view_as_rows(preacts),
            )
            self.sums[:, chunk] = preacts.swapaxes(0, 1)
        hidden[:], self.cells[0] = (hidden, self.cells[-1]) if keep_state else (0, 0)
        _view_as_records(self.peeps)[:] = _view_as_records(self.peepholes).swapaxes(
            0, 1
        )[[2, 0, 1], :, None]
        out_peephole, in_peephole, forget_peephole = self.peeps
        scratch, forget_scratch = scratch_pair = self.work[:2]
        product = self.work[:4].reshape(self.sums.shape[1:])
        product_rows = self.work[:4].reshape(-1, u)
        hidden_records = _view_as_records(hidden)
        recurrent_weights = self.matrix[:, -u:]

        for (
            step_views,
            in_forget_gates,
            non_output_gates,
            next_operand,
            result,
        ) in self.way_there:
            (
                out_gate,
                in_gate,
                forget_gate,
                candidate,
                prev_cell,
                cell,
                tanh_cell,
                preacts,
                gate_rows,
            ) = step_views
            add(np.matmul(hidden, recurrent_weights, product), preacts, product)
            product_rows.take(self.by_gate, 0, gate_rows, "clip")
            multiply(in_peephole, prev_cell, scratch)
            multiply(forget_peephole, prev_cell, forget_scratch)
            multiply(
                add(in_forget_gates, scratch_pair, in_forget_gates),
                half,
                in_forget_gates,
            )
            tanh(non_output_gates, non_output_gates)
            _tanh_to_sigmoid(in_forget_gates, half)
            add(
                multiply(forget_gate, prev_cell, cell),
                multiply(in_gate, candidate, scratch),
                cell,
            )
            add(out_gate, multiply(out_peephole, cell, scratch), out_gate)
            _tanh_to_sigmoid(tanh(multiply(out_gate, half, out_gate), out_gate), half)
            multiply(out_gate, tanh(cell, tanh_cell), hidden)
            next_operand[...] = result[...] = hidden_records

    def _back_through_time(self) -> tuple[np.ndarray, ...]:
        """Overwrite ``sums`` with the pre-activation gradients and return each peephole's unreduced gradient terms."""
        add = np.add
        subtract = np.subtract
        multiply = np.multiply
        one = np.array(1, self.matrix.dtype)
        self.transposed[:] = self.matrix[:, -self.u :].swapaxes(1, 2)
        d_out_gate, d_in_gate, d_forget_gate, d_candidate, dh_dc = self.work
        d_sigmoids = self.work[:3]
        d_tanhs = self.work[3:]
        d_gate_rows = self.work[:4].reshape(-1, self.u)
        out_term, dc_dc_prev, forget_term = peephole_terms = self.spare[:3]
        d_cell, d_next_preacts = self.spare[3], None
        d_cell[:] = 0

        for step_views, sigmoids, d_hidden in self.way_back:
            (
                out_gate,
                in_gate,
                forget_gate,
                candidate,
                prev_cell,
                cell,
                tanh_cell,
                preacts,
                gate_rows,
            ) = step_views
            if d_next_preacts is not None:
                add(
                    d_hidden,
                    np.matmul(d_next_preacts, self.transposed, out_term),
                    d_hidden,
                )
            d_next_preacts = preacts
            multiply(subtract(one, sigmoids, d_sigmoids), sigmoids, d_sigmoids)
            multiply(d_out_gate, tanh_cell, d_out_gate)
            multiply(d_in_gate, candidate, d_in_gate)
            multiply(d_forget_gate, prev_cell, d_forget_gate)
            multiply(d_sigmoids, self.peeps, peephole_terms)
            multiply(candidate, candidate, d_candidate)
            multiply(tanh_cell, tanh_cell, dh_dc)
            subtract(one, d_tanhs, d_tanhs)
            add(multiply(dh_dc, out_gate, dh_dc), out_term, dh_dc)
            add(d_cell, multiply(dh_dc, d_hidden, dh_dc), d_cell)
            multiply(multiply(d_candidate, in_gate, d_candidate), d_cell, d_candidate)
            # Store the peephole gradient terms in three buffers that are no longer needed.
            multiply(multiply(d_out_gate, d_hidden, d_out_gate), cell, cell)
            multiply(multiply(d_in_gate, d_cell, d_in_gate), prev_cell, tanh_cell)
            multiply(
                multiply(d_forget_gate, d_cell, d_forget_gate), prev_cell, d_hidden
            )
            add(add(dc_dc_prev, forget_gate, dc_dc_prev), forget_term, dc_dc_prev)
            multiply(d_cell, dc_dc_prev, d_cell)
            d_gate_rows.take(self.side_by_side, 0, gate_rows, "clip")
        return self.squashed, self.d_results, self.cells[1:]

    def backward(
        self,
        d_matrix: np.ndarray,
        d_peepholes: np.ndarray,
        d_inputs: np.ndarray | None = None,
    ) -> None:
        """Backpropagate ``d_results`` into the given arrays, overwriting it. Requires a ``forward`` from zero state."""
        for k, terms in enumerate(self._back_through_time()):
            d_peepholes[:, k] = terms.sum(axis=0).sum(axis=1)
        for chunk, operands, d_preacts in self.groups:
            operands[:], d_preacts[:] = self.operands[:, chunk].swapaxes(
                0, 1
            ), self.sums[:, chunk].swapaxes(0, 1)
            np.matmul(
                _view_as_rows(operands).swapaxes(1, 2),
                _view_as_rows(d_preacts),
                d_matrix[chunk],
            )
            if d_inputs is not None:
                d_chunk_inputs = _view_as_rows(d_preacts) @ self.matrix[
                    chunk, 1 : -self.u
                ].swapaxes(1, 2)
                d_inputs[:, chunk] = d_chunk_inputs.reshape(
                    *d_preacts.shape[:3], -1
                ).swapaxes(0, 1)


class _Networks:
    """A stack of networks with buffers allocated for inputs of shape (networks, windows, steps)."""

    def __init__(
        self,
        parts: Sequence[np.ndarray],
        windows: int,
        steps: int,
        arena: _ArenaAllocator | None = None,
    ) -> None:
        self.head, arena = parts[4], arena or _ArenaAllocator(parts[4].dtype)
        self.top = arena.take(len(self.head), steps, windows, self.head.shape[1])
        self.top[..., 0] = 1
        self.second = _LSTMLayer(*parts[2:4], self.top[..., 1:].swapaxes(0, 1), arena)
        self.first = _LSTMLayer(*parts[:2], self.second.inputs, arena)
        self.d_parts = [arena.take(*part.shape) for part in parts]

    def feed(self, inputs: np.ndarray, keep_state: bool = False) -> np.ndarray:
        """Return the output for every input, starting from zero state unless ``keep_state`` is set."""
        self.first.inputs[..., 0] = inputs.transpose(2, 0, 1)
        self.first.forward(keep_state)
        self.second.forward(keep_state)
        return (
            (_view_as_rows(self.top) @ self.head)
            .reshape(self.top.shape[:3])
            .swapaxes(1, 2)
        )

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return each parameter array's gradient of the squared error, summed over steps and averaged over windows."""
        n_networks, n_windows, steps = inputs.shape
        d_outputs = np.ascontiguousarray(
            (self.feed(inputs) - labels).swapaxes(1, 2)
        ) * (2 / n_windows)
        np.matmul(
            _view_as_rows(self.top).swapaxes(1, 2),
            d_outputs.reshape(n_networks, -1, 1),
            self.d_parts[4],
        )
        # Replicate the output weights for each window, so one matrix product replaces many small multiplications.
        heads = np.zeros(
            (n_networks, n_windows * n_windows, self.second.u), self.head.dtype
        )
        heads[:, :: n_windows + 1] = self.head[:, None, 1:, 0]
        d_hidden = self.second.d_results.reshape(steps, n_networks, -1).swapaxes(0, 1)
        np.matmul(d_outputs, heads.reshape(n_networks, n_windows, -1), d_hidden)
        self.second.backward(*self.d_parts[2:4], self.first.d_results)
        self.first.backward(*self.d_parts[:2])
        return self.d_parts


def _fuse_layers(
    parts: Sequence[np.ndarray], units: Units
) -> tuple[np.ndarray, np.ndarray]:
    """Fuse both layers' matrices and peepholes. The matrix applies to a constant 1, the input and both hidden states.

    The candidate comes first, and all weights that feed a sigmoid are negated.
    """
    (units1, units2), u, n_networks = units, sum(units), len(parts[0])
    layer2_matrix = parts[2].swapaxes(1, 2).reshape(n_networks, 4, units2, -1)
    matrix = np.zeros((n_networks, 4, u, 2 + u))
    matrix[..., :units1, : 2 + units1] = (
        parts[0].swapaxes(1, 2).reshape(n_networks, 4, units1, -1)
    )
    matrix[..., units1:, 0], matrix[..., units1:, 2:] = (
        layer2_matrix[..., 0],
        layer2_matrix[..., 1:],
    )
    return np.hstack([matrix[:, 3:], -matrix[:, :3]]).reshape(
        n_networks, 4 * u, -1
    ), -np.dstack([parts[1], parts[3]])


def outputs(weights: np.ndarray, units: Units, windows: np.ndarray) -> np.ndarray:
    """Run inference on each row of ``windows``, from zero state and in double precision. Both arrays may be stacked.

    There is no backward pass, so only the current state is kept. The second layer lags the first by one time step,
    so each operation computes both layers. Instead of multiplying by sigmoid(x), a gate divides by 1 + exp(-x), which
    correctly gives 0 on overflow.
    """
    *parts, head = _unpack_weights(np.atleast_2d(weights).astype(float), units)
    (matrix, peepholes), units1, one = (
        _fuse_layers(parts, units),
        units[0],
        np.array(1.0),
    )
    stacked = windows.reshape(len(head), *windows.shape[-2:])
    arena = _ArenaAllocator(head.dtype)
    result, (n_networks, n_windows, steps), u = (
        np.empty(stacked.shape),
        stacked.shape,
        sum(units),
    )
    for chunk in _split_evenly(n_windows, _SCORING_CELLS_PER_BATCH // (n_networks * u)):
        inputs = stacked[:, chunk].transpose(2, 0, 1)
        batch_shape = (n_networks, chunk.stop - chunk.start)
        state = arena.rewind().take(9, u, *batch_shape)
        operands = arena.take(2 + u, *batch_shape)
        (
            candidate,
            in_gate,
            forget_gate,
            out_gate,
            cell,
            scratch,
            in_peephole,
            forget_peephole,
            out_peephole,
        ) = state
        state[6:], cell[:], operands[0], operands[1:] = (
            peepholes.transpose(1, 2, 0)[..., None],
            0,
            1,
            0,
        )
        in_forget_gates = state[1:3]
        hidden = operands[2:]
        preds = arena.take(steps, n_networks, 1, batch_shape[1])
        gate_matmul_args = (
            matrix,
            operands.swapaxes(0, 1),
            state[:4].reshape(-1, *batch_shape).swapaxes(0, 1),
        )
        head_matmul_args = head[:, 1:].swapaxes(1, 2), hidden[units1:].swapaxes(0, 1)
        with np.errstate(over="ignore"):
            for t in range(steps + 1):
                operands[1] = inputs[min(t, steps - 1)]
                np.matmul(*gate_matmul_args)
                in_gate += np.multiply(in_peephole, cell, scratch)
                forget_gate += np.multiply(forget_peephole, cell, scratch)
                np.add(np.exp(in_forget_gates, in_forget_gates), one, in_forget_gates)
                cell /= forget_gate
                cell += np.divide(np.tanh(candidate, candidate), in_gate, candidate)
                out_gate += np.multiply(out_peephole, cell, scratch)
                np.divide(
                    np.tanh(cell, scratch),
                    np.add(np.exp(out_gate, out_gate), one, out_gate),
                    hidden,
                )
                if t:
                    np.matmul(*head_matmul_args, preds[t - 1])
                else:
                    hidden[units1:] = cell[units1:] = 0
        result[:, chunk] = preds[:, :, 0].transpose(1, 2, 0)
    result += head[:, :1]
    return result.reshape(windows.shape)


def predict_by_network(
    weights: np.ndarray, units: Units, windows: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each key k of ``windows`` with the ``outputs`` of network k for ``windows[k]``, in no guaranteed order.

    Each network's windows are padded to whole cache lines, and networks with the same padded shape are stacked.
    """
    ids_by_shape = defaultdict(list)
    for k, inputs in windows.items():
        ids_by_shape[
            len(inputs) + -len(inputs) % (_CACHE_LINE_BYTES // inputs.itemsize),
            inputs.shape[1],
        ].append(k)
    for (count, steps), ids in ids_by_shape.items():
        for stack in (
            ids[chunk]
            for chunk in _split_evenly(
                len(ids), _SCORING_CELLS_PER_BATCH // (count * sum(units))
            )
        ):
            padded = np.zeros((len(stack), count, steps))
            for k, inputs in zip(stack, padded):
                inputs[: len(windows[k])] = windows[k]
            for k, preds in zip(stack, outputs(weights[stack], units, padded)):
                yield k, preds[: len(windows[k])]


def roll_out(
    weights: np.ndarray, units: Units, inputs: np.ndarray, steps: int
) -> np.ndarray:
    """Forecast the next ``steps`` values for each window of ``inputs`` (networks, windows, time), in double precision.

    Each step takes all outputs of the previous step as input, carries the state over, and emits its last output.
    """
    networks = _Networks(
        _unpack_weights(weights.astype(float), units), *inputs.shape[1:]
    )
    forecasts = np.empty((*inputs.shape[:2], steps))
    for step in range(steps):
        inputs = networks.feed(inputs, keep_state=step > 0)
        forecasts[..., step] = inputs[..., -1]
    return forecasts


def _apply_rmsprop(
    part: np.ndarray,
    mean_squares: np.ndarray,
    gradient: np.ndarray,
    bias_rows: int,
    rates: np.ndarray,
    l2: float,
) -> None:
    """Update one stacked parameter array and its ``mean_squares`` in place. The ``l2`` penalty excludes biases."""
    for chunk in _split_evenly(len(part), _WEIGHTS_PER_BATCH // part[0].size):
        weights = part[chunk]
        mean_sq = mean_squares[chunk]
        step = gradient[chunk]
        scratch = l2 * weights
        scratch[:, :bias_rows] = 0
        step += scratch
        np.multiply(step, step, scratch)
        scratch *= 1 - RMSPROP_DECAY
        mean_sq *= RMSPROP_DECAY
        mean_sq += scratch
        step /= np.sqrt(np.add(mean_sq, RMSPROP_EPSILON, scratch), scratch)
        step *= rates[chunk]
        weights -= step


def run_epoch(
    weights: np.ndarray,
    mean_squares: np.ndarray,
    units: Units,
    series: Sequence[np.ndarray],
    batches: Sequence[np.ndarray],
    learning_rate: float | np.ndarray,
    l2: float,
    window: int,
) -> None:
    """Apply one RMSProp update per batch, modifying ``weights`` and the optimiser's ``mean_squares`` in place.

    ``batches[k]`` has one row per update of network k, holding the start indices of its windows in ``series[k]``.
    """
    n_updates = np.array([len(starts) for starts in batches])
    weight_arena = _ArenaAllocator(weights.dtype, _BLOCK_BYTES)
    work_arena = _ArenaAllocator(weights.dtype, _BLOCK_BYTES)
    # Stack networks with similar update counts. Sorting by descending count means that the networks still training
    # are always a prefix of the stack.
    training_order = np.argsort(-n_updates, kind="stable")[
        : np.count_nonzero(n_updates)
    ]
    for stack in _split_evenly(
        len(training_order),
        networks_per_stack(units, batches[0].shape[1], training=True),
    ):
        ids = training_order[stack]
        values = np.concatenate([series[k] for k in ids]).astype(weights.dtype)
        offsets = np.cumsum([0] + [len(series[k]) for k in ids])
        starts = np.concatenate(
            [batches[k] + offset for k, offset in zip(ids, offsets)]
        )
        batch_offsets = np.cumsum(n_updates[ids]) - n_updates[ids]
        rates = np.broadcast_to(learning_rate, len(weights))[ids, None, None].astype(
            weights.dtype
        )
        parts = _unpack_weights(weights[ids], units, weight_arena.rewind())
        mean_sq_parts = _unpack_weights(mean_squares[ids], units, weight_arena)
        sliding_windows = sliding_window_view(values, window + 1)
        start_update = 0
        for end_update in np.unique(n_updates[ids]):
            active = slice(np.count_nonzero(n_updates[ids] >= end_update))
            networks = _Networks(
                [part[active] for part in parts],
                starts.shape[1],
                window,
                work_arena.rewind(),
            )
            for update in range(start_update, end_update):
                examples = sliding_windows[starts[batch_offsets[active] + update]]
                gradients = networks.gradients(examples[..., :-1], examples[..., 1:])
                for part, mean_sq, gradient, bias_rows in zip(
                    parts, mean_sq_parts, gradients, _BIAS_ROWS
                ):
                    _apply_rmsprop(
                        part[active],
                        mean_sq[active],
                        gradient,
                        bias_rows,
                        rates[active],
                        l2,
                    )
            start_update = end_update
        weights[ids], mean_squares[ids] = _pack_weights(parts), _pack_weights(
            mean_sq_parts
        )
