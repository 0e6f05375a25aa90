"""NumPy kernels of the position evaluator, run inside Arrow-batched tasks.

The network: two embedding tables (one per side, input_dim x H) sum-pooled
over a position's feature indices, concatenated White first, then
2H -> 32 -> ReLU -> 32 -> ReLU -> 1. An empty feature list pools to zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

INPUT_DIM = 40960
TENSORS = (
    "white_embed.weight",
    "black_embed.weight",
    "mlp.0.weight",
    "mlp.0.bias",
    "mlp.2.weight",
    "mlp.2.bias",
    "mlp.4.weight",
    "mlp.4.bias",
)
EMBEDDINGS = ("white_embed.weight", "black_embed.weight")


def segment_sum(values: np.ndarray, segments: np.ndarray, count: int) -> np.ndarray:
    """Row sums of `values` per segment id; `segments` must be sorted ascending."""
    out = np.zeros((count, values.shape[1]), dtype=values.dtype)
    if len(segments) == 0:
        return out
    starts = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]])
    out[segments[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def pooled(table: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Sum of `table` rows per list of indices (Arrow list array), in float64."""
    lists = lists.cast(pa.list_(pa.int32())) if lists.type != pa.list_(pa.int32()) else lists
    n = len(lists)
    h = table.shape[1]
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    values = np.asarray(lists.values.to_numpy(zero_copy_only=False), dtype=np.int64)
    if lists.null_count:
        # A null list pools to zeros, like an empty one.
        valid = np.asarray(lists.is_valid(), dtype=bool)
        lengths = np.diff(offsets) * valid
    else:
        lengths = np.diff(offsets)
    if not values.size:
        return np.zeros((n, h), dtype=np.float64)
    seg = np.repeat(np.arange(n), np.diff(offsets))
    keep = np.repeat(lengths > 0, np.diff(offsets))
    return segment_sum(table[values[keep]].astype(np.float64), seg[keep], n)


def for_scoring(model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The layers in 64-bit floats, with the first linear layer applied to every embedding row already.

    Pooling and that layer are both sums, so their order doesn't matter, and
    rows of 32 numbers are pooled instead of whole embeddings. A row of zeros is added.
    """
    layers = {name: model[name].astype(np.float64) for name in TENSORS if name not in EMBEDDINGS and name != "mlp.0.weight"}
    halves = np.split(model["mlp.0.weight"].astype(np.float64), [model[EMBEDDINGS[0]].shape[1]], axis=1)
    for name, half in zip(EMBEDDINGS, halves, strict=True):
        table = model[name]
        layers[name] = np.zeros((INPUT_DIM + 1, len(half)))
        for i in range(0, len(table), 4096):
            layers[name][i : i + len(table[i : i + 4096])] = table[i : i + 4096].astype(np.float64) @ half.T
    return layers


def predict(layers: dict[str, np.ndarray], pooled_rows: np.ndarray) -> np.ndarray:
    """Predictions from the pooled rows of `for_scoring`."""
    h1 = np.maximum(pooled_rows + layers["mlp.0.bias"], 0.0)
    h2 = np.maximum(h1 @ layers["mlp.2.weight"].T + layers["mlp.2.bias"], 0.0)
    return (h2 @ layers["mlp.4.weight"].T + layers["mlp.4.bias"])[:, 0]


def score_batches(batches: Iterator[pa.RecordBatch], layers_bc, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """Pass `keep` columns through and add the prediction of each row, from its feature lists or else its position."""
    layers = layers_bc.value
    for batch in batches:
        if "position" in batch.schema.names[len(keep) :]:
            rows = pooled_positions(layers, batch.column(len(keep)))
        else:
            rows = sum(pooled(layers[name], batch.column(c)) for name, c in zip(EMBEDDINGS, ("white_indices", "black_indices")))
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in range(len(keep))] + [pa.array(predict(layers, rows), type=pa.float64())], names=list(keep) + ["prediction"]
        )


# By character: how many squares it fills in a placement, and the piece's number in either side's features.
WIDTHS, WHITE_ORDER, BLACK_ORDER = np.zeros(256, np.int64), np.full(256, -1), np.full(256, -1)
for _i, (_white, _black) in enumerate(zip("PpNnBbRrQq", "pPnNbBrRqQ", strict=True)):
    WHITE_ORDER[ord(_white)], BLACK_ORDER[ord(_black)] = _i, _i
for _c in "PNBRQKpnbrqk12345678":
    WIDTHS[ord(_c)] = int(_c) if _c.isdigit() else 1


POOLED_AT_ONCE = 1024  # keeps sums in the processor's cache


def placed_pieces(positions: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, character and square of every piece in positions that begin with a whole placement and a space."""
    positions = positions.cast(pa.large_string())
    edges = np.frombuffer(positions.buffers()[1], np.int64)[positions.offset : positions.offset + len(positions) + 1]
    text = np.frombuffer(positions.buffers()[2], np.uint8)[edges[0] : edges[-1]]
    starts, spaces = edges[:-1] - edges[0], np.flatnonzero(text == ord(" "))
    lengths = spaces[np.searchsorted(spaces, starts)] - starts
    first = np.cumsum(lengths) - lengths
    text = text[np.arange(lengths.sum()) + np.repeat(starts - first, lengths)]
    passed = np.cumsum(WIDTHS[text]) - 1  # 64 squares a row, from a8 to h1
    at = np.flatnonzero(text >= ord("A"))
    return passed[at] >> 6, text[at], passed[at] & 63 ^ 56


def pooled_positions(layers: dict[str, np.ndarray], positions: pa.Array) -> np.ndarray:
    """What `pooled` gives for both sides' HalfKP features, added up, straight from the position texts."""
    parts = [_pooled_block(layers, positions.slice(i, POOLED_AT_ONCE)) for i in range(0, len(positions), POOLED_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros((0, len(layers["mlp.0.bias"])))


def _pooled_block(layers: dict[str, np.ndarray], positions: pa.Array) -> np.ndarray:
    row, piece, square = placed_pieces(positions)
    kings = np.full((2, len(positions)), -1)
    for side, king in enumerate("Kk"):
        found = piece == ord(king)
        np.maximum.at(kings[side], row[found], square[found])
    men = WHITE_ORDER[piece] >= 0
    row, piece, square = row[men], piece[men], square[men]
    counts = np.bincount(row, minlength=len(positions))
    place = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    total = np.zeros((len(positions), len(layers["mlp.0.bias"])))
    for name, king, order, mirror in zip(EMBEDDINGS, kings, (WHITE_ORDER, BLACK_ORDER), (0, 56)):
        # One line for the positions' first man, second man and so on; the table's last row is zeros.
        index = np.full((counts.max(initial=0), len(positions)), INPUT_DIM)
        index[place, row] = np.where(king[row] >= 0, king[row] * 640 + order[piece] * 64 + (square ^ mirror), INPUT_DIM)
        for line in index:
            total += layers[name].take(line, axis=0)
    return total


def shapes(hidden: int) -> dict[str, tuple[int, int]]:
    """Rows of each tensor and their length; a bias is one row."""
    sizes = [(INPUT_DIM, hidden), (INPUT_DIM, hidden), (32, 2 * hidden), (1, 32), (32, 32), (1, 32), (1, 32), (1, 1)]
    return dict(zip(TENSORS, sizes, strict=True))


def initial_rows(tensor: str, rows: np.ndarray, hidden: int, seed: int) -> np.ndarray:
    """Weights before training: embeddings N(0, 1), linear layers uniform within 1/sqrt(fan_in).

    Each row has a random stream of its own, so any task can make any row.
    """
    width = shapes(hidden)[tensor][1]
    streams = [np.random.default_rng([seed, TENSORS.index(tensor), int(r)]) for r in rows]
    if tensor in EMBEDDINGS:
        drawn = [s.standard_normal(width) for s in streams]
    else:
        bound = 1 / np.sqrt({"0": 2 * hidden, "2": 32, "4": 32}[tensor[4]])
        drawn = [s.uniform(-bound, bound, width) for s in streams]
    return np.array(drawn, np.float32).reshape(len(rows), width)


class Adam:
    """Adam with lazy (touched rows only) updates for the embedding tables."""

    def __init__(self, model: dict[str, np.ndarray], lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999,
                 eps: float = 1e-8) -> None:
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = {k: np.zeros_like(v) for k, v in model.items()}
        self.v = {k: np.zeros_like(v) for k, v in model.items()}
        self.t = {k: np.zeros(v.shape[0] if k in EMBEDDINGS else 1, dtype=np.int64) for k, v in model.items()}

    def step_dense(self, name: str, param: np.ndarray, grad: np.ndarray) -> None:
        self.t[name][0] += 1
        t = self.t[name][0]
        m, v = self.m[name], self.v[name]
        m *= self.b1
        m += (1 - self.b1) * grad
        v *= self.b2
        v += (1 - self.b2) * grad * grad
        mhat = m / (1 - self.b1**t)
        vhat = v / (1 - self.b2**t)
        param -= (self.lr * mhat / (np.sqrt(vhat) + self.eps)).astype(param.dtype)

    def step_rows(self, name: str, param: np.ndarray, rows: np.ndarray, grad: np.ndarray, held: np.ndarray) -> None:
        """Update some rows of `param`, of which `held` is a copy that may be overwritten."""
        self.t[name][rows] += 1
        t = self.t[name][rows]
        bias1 = (1 - self.b1**t).astype(np.float32)[:, None]
        bias2 = (1 - self.b2**t).astype(np.float32)[:, None]
        m, v, part = self.m[name].take(rows, axis=0), self.v[name].take(rows, axis=0), np.multiply(grad, 1 - self.b1)
        m *= self.b1
        m += part
        v *= self.b2
        np.multiply(grad, 1 - self.b2, out=part)
        part *= grad
        v += part
        self.m[name][rows] = m
        self.v[name][rows] = v
        m /= bias1
        m *= self.lr
        v /= bias2
        np.sqrt(v, out=v)
        v += self.eps
        m /= v
        held -= m
        param[rows] = held


def used_rows(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows that lists of row numbers name, and how often each list names each of them.

    With these small counts, sums by list and sums by row are matrix products.
    """
    rows, inverse = np.unique(np.concatenate(lists), return_inverse=True)
    cells = inverse * len(lists) + np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.bincount(cells, minlength=len(rows) * len(lists)).astype(np.float32).reshape(len(rows), len(lists))


def train_pass(model: dict[str, np.ndarray], opt: Adam, white: list[np.ndarray], black: list[np.ndarray],
               target: np.ndarray, order: np.ndarray, batch_size: int) -> float:
    """One pass of mini-batch Adam over `order`, changing `model` and `opt`; returns the sum of squared errors."""
    sse = 0.0
    A, a = model["mlp.0.weight"], model["mlp.0.bias"]
    C, c = model["mlp.2.weight"], model["mlp.2.bias"]
    D, d = model["mlp.4.weight"], model["mlp.4.bias"]
    Ew, Eb = model["white_embed.weight"], model["black_embed.weight"]
    h = Ew.shape[1]
    for start in range(0, len(order), batch_size):
        idx = order[start:start + batch_size]
        b = len(idx)
        wl = [white[i] for i in idx]
        bl = [black[i] for i in idx]
        wrows, wuses = used_rows(wl)
        brows, buses = used_rows(bl)
        wheld, bheld = Ew.take(wrows, axis=0), Eb.take(brows, axis=0)
        x = np.concatenate([wuses.T @ wheld, buses.T @ bheld], axis=1)
        z1 = x @ A.T + a
        h1 = np.maximum(z1, 0)
        z2 = h1 @ C.T + c
        h2 = np.maximum(z2, 0)
        y = (h2 @ D.T + d)[:, 0]
        err = y - target[idx]
        sse += float(np.sum(err.astype(np.float64) ** 2))
        dy = (2.0 / b) * err[:, None].astype(np.float32)
        gD = dy.T @ h2
        gd = dy.sum(axis=0)
        dz2 = (dy @ D) * (z2 > 0)
        gC = dz2.T @ h1
        gc = dz2.sum(axis=0)
        dz1 = (dz2 @ C) * (z1 > 0)
        gA = dz1.T @ x
        ga = dz1.sum(axis=0)
        dx = dz1 @ A
        for name, param, grad in (("mlp.0.weight", A, gA), ("mlp.0.bias", a, ga), ("mlp.2.weight", C, gC),
                                  ("mlp.2.bias", c, gc), ("mlp.4.weight", D, gD), ("mlp.4.bias", d, gd)):
            opt.step_dense(name, param, grad)
        opt.step_rows("white_embed.weight", Ew, wrows, wuses @ dx[:, :h], wheld)
        opt.step_rows("black_embed.weight", Eb, brows, buses @ dx[:, h:], bheld)
    return sse
