"""Document quality by attention over passages, learned from document labels.

A text is cut into passages of ``PASSAGE_WORDS`` words. Each passage is encoded
by its mix of characters (shares of each punctuation mark, letter case, digits and
white space), by word length and how much words repeat, and by the words
themselves, counted in ``BUCKETS`` by their hashes. A small network turns these into a passage representation and a gated attention weight;
the weights of a document's passages sum to one, and the weighted representation
gives the score. Only documents are labelled; which passages matter is learned.

Null, empty and wordless texts count as one blank passage and get its score.
Rows with a null label or text are not learned from, and repeated rows count
each time. Without two classes to learn from, every score is the share of 1s.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.llm.texts import bounded_sample, map_texts, word_bounds, word_hashes

PASSAGE_WORDS = 64
#: Labelled documents that the network is trained on, at most about.
TRAINING_ROWS = 6_000
HIDDEN, GATES, STEPS, RATE, DECAY = 24, 12, 400, 0.02, 1e-4

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Each ASCII punctuation mark is a class; so are a-z, A-Z, digits, spaces, line ends, other controls and non-ASCII.
_KINDS = [range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), [9, 32], [10, 13], range(0x80, 0x100)]
_CLASS = np.zeros(256, np.int64)
for _kind, _members in enumerate(_KINDS, 1):
    _CLASS[list(_members)] = _kind
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS[_MARKS] = np.arange(len(_MARKS)) + len(_KINDS) + 1
CLASSES = len(_KINDS) + len(_MARKS) + 1
#: Groups that words fall into by their hashes.
BUCKETS = 128
FEATURES = CLASSES + 4 + BUCKETS


def encode_passages(text: bytes) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each passage of a text, at least one."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data, ~_SPACE)
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    number = -(-len(starts) // PASSAGE_WORDS)
    edges = np.append(starts[::PASSAGE_WORDS], len(data))
    edges[0] = 0
    sizes = np.diff(edges)
    mixed = np.repeat(np.arange(number) * CLASSES, sizes) + _CLASS[data]
    shares = np.bincount(mixed, minlength=number * CLASSES).reshape(number, CLASSES) / sizes[:, None]
    words = np.full(number * PASSAGE_WORDS, 0, np.uint64)
    words[:len(starts)] = word_hashes(data, starts, ends)
    words = words.reshape(number, PASSAGE_WORDS)
    count = np.full(number, PASSAGE_WORDS)
    count[-1] = len(starts) - (number - 1) * PASSAGE_WORDS
    real = np.arange(PASSAGE_WORDS) < count[:, None]
    repeats = ((words[:, 1:] == words[:, :-1]) & real[:, 1:]).sum(axis=1) / count
    ordered = np.sort(words, axis=1)
    distinct = (ordered[:, 1:] != ordered[:, :-1]).sum(axis=1) + (count == PASSAGE_WORDS)
    length = np.add.reduceat(ends - starts, np.arange(0, len(starts), PASSAGE_WORDS)) / count
    buckets = (np.arange(number)[:, None] * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64))[real]
    vocabulary = np.bincount(buckets, minlength=number * BUCKETS).reshape(number, BUCKETS) / count[:, None]
    return np.column_stack([np.sqrt(shares), repeats, distinct / count, np.log1p(length), count / PASSAGE_WORDS,
                            np.sqrt(vocabulary)]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Gated attention over the encoded passages of documents."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Encoded passages as the network takes them."""
        return (rows - self.mean) / self.scale

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict]:
        """Scores of documents whose scaled passages start at the rows ``first``, and the steps on the way."""
        w = self.weights
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        raw = (content * gate) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
        attention = raw / np.add.reduceat(raw, first)[owner]
        pooled = np.add.reduceat(attention[:, None] * hidden, first)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"][0])
        return score, {"owner": owner, "hidden": hidden, "content": content, "gate": gate,
                       "attention": attention, "pooled": pooled}

    def gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy for each weight."""
        w = self.weights
        score, s = self.forward(x, first)
        error = (score - labels) / np.float32(len(labels))
        to_pooled = (error[:, None] * w["score"])[s["owner"]]
        to_attention = (s["hidden"] * to_pooled).sum(axis=1)
        mean = np.add.reduceat(s["attention"] * to_attention, first)[s["owner"]]
        to_raw = s["attention"] * (to_attention - mean)
        to_both = to_raw[:, None] * w["attend"]
        to_content = to_both * s["gate"] * (1 - s["content"] ** 2)
        to_gate = to_both * s["content"] * s["gate"] * (1 - s["gate"])
        to_hidden = s["attention"][:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_encoded = to_hidden * (1 - s["hidden"] ** 2)
        return {"encode": x.T @ to_encoded, "encode_bias": to_encoded.sum(axis=0),
                "content": s["hidden"].T @ to_content, "gate": s["hidden"].T @ to_gate,
                "attend": (s["content"] * s["gate"]).T @ to_raw,
                "score": s["pooled"].T @ error, "score_bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
    """Train on the encoded passages of labelled documents with Adam over all of them at once."""
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES), np.float32)
    first = np.cumsum([0] + [len(b) for b in bags])[:-1]
    random = np.random.default_rng(0)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
    weights = {"encode": draw(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "content": draw(HIDDEN, GATES),
               "gate": draw(HIDDEN, GATES), "attend": draw(GATES), "score": np.zeros(HIDDEN),
               "score_bias": np.array([np.log(share / (1 - share))])}
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + np.float32(0.01), weights)
    if len(np.unique(labels)) < 2:
        return model
    rows = model.scaled(rows)
    first_moment = {k: np.zeros_like(v) for k, v in weights.items()}
    second_moment = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, STEPS + 1):
        for name, slope in model.gradient(rows, first, labels).items():
            slope = slope + DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * slope
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * slope**2
            move = first_moment[name] / (1 - 0.9**step) / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] -= RATE * (1 - step / (STEPS + 1)) * move
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> AttentionModel:
    """A model from documents whose ``label`` (0 or 1) is known.

    About ``rows`` labels at most are used, chosen by a hash of ``key``; only they
    are sent to the tasks that read the documents, and only the encoded passages
    of their texts to the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("__label"))
    chosen = F.broadcast(bounded_sample(known, key, rows))
    found = docs.where(F.col(text).isNotNull()).select(key, text).join(chosen, key)

    def compute(texts: list) -> dict[str, list]:
        return {"passages": [encode_passages(t or b"").tobytes() for t in texts]}

    encoded = map_texts(found, lambda: compute, "passages binary", text, keep=[key, "__label"]).collect()
    encoded.sort(key=lambda r: (r[key], r["passages"]))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in encoded]
    return fit(bags, np.array([r["__label"] for r in encoded], np.float32))


def score(docs: DataFrame, model: AttentionModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) of each whole text."""

    def compute(texts: list) -> dict[str, list]:
        out: list[float] = []
        for at in range(0, len(texts), 100):
            bags = [encode_passages(t or b"") for t in texts[at:at + 100]]
            first = np.cumsum([0] + [len(b) for b in bags])[:-1]
            out += model.forward(model.scaled(np.concatenate(bags)), first)[0].tolist()
        return {"score": out}

    return map_texts(docs, lambda: compute, "score double", text, keep)
