"""A small bidirectional LSTM that tells main text from the rest of a page.

Each leaf block becomes a vector of hashed tag-path names and hashed words. The network reads
a page's blocks in both directions, so each block is judged with the whole document in view.
Training and use are plain numpy; the fitted weights are a few thousand numbers.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import lru_cache

import numpy as np

from reelmart.llm.html_blocks import Block
from reelmart.llm.labelled_pages import labelled_page

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 128, 32, 6
INPUT = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
HIDDEN = 24
#: Composed pages that the model is fitted on: the bound of the labelled sample.
TRAINING_PAGES = 1800
EPOCHS = 6
BATCH = 25

WORD = re.compile(r"\w+|[©·|»]")


@lru_cache(maxsize=1 << 16)
def _slot(token: str, size: int) -> tuple[int, float]:
    code = zlib.crc32(token.encode("utf-8", "replace"))
    return code % size, 1.0 if code >> 31 else -1.0


def _hashed(tokens: list[str], size: int) -> np.ndarray:
    vector = np.zeros(size)
    for token in tokens:
        slot, sign = _slot(token, size)
        vector[slot] += sign
    return 2 * vector / max(1.0, float(np.sqrt(vector @ vector)))


def _path_tokens(block: Block) -> list[str]:
    tokens, above = [], "page"
    for tag, names in block.path:
        if tag in ("html", "body"):
            continue
        tokens += [tag, f"{above}>{tag}"]
        for name in names:
            tokens += [f".{name}", f".{name[:4]}"]
        above = tag
    return [*tokens, f"leaf {above}"]


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, and the block's length, links and position."""
    rows = np.zeros((len(blocks), INPUT), np.float32)
    paths: dict[int, np.ndarray] = {}
    for row, block in enumerate(blocks):
        text = block.text
        words = WORD.findall(text.lower())
        rows[row, :PATH_SIZE] = _hashed(_path_tokens(block), PATH_SIZE)
        rows[row, PATH_SIZE : PATH_SIZE + WORD_SIZE] = _hashed(words, WORD_SIZE)
        rows[row, PATH_SIZE + WORD_SIZE :] = (
            math.log1p(len(words)) / 3,
            min(1.0, block.linked / max(1, len(text))),
            text[-1:] in ".?!",
            len(words) < 4,
            row == 0,
            row == len(blocks) - 1,
        )
    return rows


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class Labeller:
    """Weights of both directions and of the output; sequences are (time, page, features)."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        scale = 1 / math.sqrt(INPUT + HIDDEN)
        self.weights = {
            name: draw.normal(0, scale, (INPUT + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for name in ("ahead", "back")
        }
        for way in ("ahead", "back"):
            self.weights[way][-1, HIDDEN : 2 * HIDDEN] = 1  # start by remembering
        self.weights["out"] = np.zeros(2 * HIDDEN + 1, np.float32)

    def _read(self, inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, keep: bool):
        """Hidden states of one direction; padded steps leave the state as it is."""
        steps, pages, _ = inputs.shape
        hidden = cell = np.zeros((pages, HIDDEN), np.float32)
        driven = inputs @ weights[:INPUT] + weights[-1]
        states, trace = np.zeros((steps, pages, HIDDEN), np.float32), []
        for step in range(steps):
            gates = driven[step] + hidden @ weights[INPUT:-1]
            admit, forget, show = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            live = mask[step][:, None]
            before, cell_before = hidden, cell
            cell = np.where(live, forget * cell + admit * new, cell)
            shown = np.tanh(cell)
            hidden = np.where(live, show * shown, hidden)
            states[step] = hidden
            if keep:
                trace.append((admit, forget, show, new, before, cell_before, shown, live))
        return states, trace

    def _learn(self, inputs: np.ndarray, trace: list, weights: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights from the errors at its hidden states."""
        gradient = np.zeros_like(weights)
        later = cell_later = np.zeros_like(errors[0])
        for step in range(len(trace) - 1, -1, -1):
            admit, forget, show, new, before, cell_before, shown, live = trace[step]
            total = errors[step] + later
            inner = np.where(live, total * show * (1 - shown**2) + cell_later, 0)
            gates = np.hstack(
                [
                    inner * new * admit * (1 - admit),
                    inner * cell_before * forget * (1 - forget),
                    np.where(live, total * shown * show * (1 - show), 0),
                    inner * admit * (1 - new**2),
                ]
            )
            gradient[:INPUT] += inputs[step].T @ gates
            gradient[INPUT:-1] += before.T @ gates
            gradient[-1] += gates.sum(axis=0)
            later = gates @ weights[INPUT:-1].T + np.where(live, 0, total)
            cell_later = np.where(live, inner * forget, cell_later)
        return gradient

    def _both(self, inputs: np.ndarray, mask: np.ndarray, keep: bool = False):
        ahead, first = self._read(inputs, mask, self.weights["ahead"], keep)
        back, second = self._read(inputs[::-1], mask[::-1], self.weights["back"], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states, _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1]), first, second

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss over all blocks and its gradient for each weight array."""
        states, chance, first, second = self._both(inputs, mask, keep=True)
        count = mask.sum()
        loss = -np.log(np.clip(np.where(labels, chance, 1 - chance), 1e-7, 1))[mask].mean()
        error = np.where(mask, chance - labels, 0) / count
        spread = error[:, :, None] * self.weights["out"][:-1]
        out = np.append(np.einsum("tp,tph->h", error, states), error.sum())
        return float(loss), {
            "ahead": self._learn(inputs, first, self.weights["ahead"], spread[:, :, :HIDDEN]),
            "back": self._learn(inputs[::-1], second, self.weights["back"], spread[::-1, :, HIDDEN:]),
            "out": out,
        }

    def label(self, pages: list[np.ndarray], cells: int = 1 << 14) -> list[np.ndarray]:
        """For each page's block vectors, which blocks are main text. Similar lengths run together."""
        labels = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            group = order[-max(1, cells // longest) :]
            del order[-len(group) :]
            inputs, mask = padded([pages[i] for i in group])
            chance = self._both(inputs, mask)[1]
            for column, page in enumerate(group):
                labels[page] = chance[: len(pages[page]), column] > 0.5
        return labels


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    inputs = np.zeros((steps, len(pages), INPUT), np.float32)
    mask = np.zeros((steps, len(pages)), bool)
    for column, page in enumerate(pages):
        inputs[: len(page), column] = page
        mask[: len(page), column] = True
    return inputs, mask


@lru_cache(maxsize=4)
def fitted(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 0) -> Labeller:
    """A labeller trained on composed pages; the same arguments give the same weights."""
    sample = []
    for number in range(pages):
        _, blocks, labels = labelled_page(number)
        if blocks:
            sample.append((vectors(blocks), np.array(labels)))
    sample.sort(key=lambda pair: len(pair[0]))  # batches of similar length
    batches = [sample[i : i + BATCH] for i in range(0, len(sample), BATCH)]
    model, draw = Labeller(seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        for number in draw.permutation(len(batches)):
            inputs, mask = padded([page for page, _ in batches[number]])
            labels = np.zeros(mask.shape, bool)
            for column, (_, known) in enumerate(batches[number]):
                labels[: len(known), column] = known
            _, gradients = model.gradients(inputs, mask, labels)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for name, gradient in gradients.items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.99 * square[name] + 0.01 * gradient**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] = (model.weights[name] - rate * change).astype(np.float32)
    return model
