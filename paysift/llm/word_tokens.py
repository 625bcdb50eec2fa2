"""Token ids of whole texts, for lower-casing BPE vocabularies with word ends.

Nearly all words are letters, digits and single punctuation marks.  A slice of
texts is rewritten so that a capital stands for the last letter of a word;
then white space can go, and one pass of a byte-pair encoder gives the ids of
the whole slice.  The other words go through the full rules of the vocabulary
one by one, and their ids are put in their places.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np

WORD_END = "</w>"
KNOWN_WORDS = 100_000
# What a byte can be in a text.
_SPACE, _LETTER, _SINGLE_DIGIT, _MARK, _LEAD, _TAIL, _OTHER = range(7)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_KINDS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _LETTER
_KINDS[list(b"0123456789")] = _SINGLE_DIGIT
_KINDS[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = _MARK
# The letters À to ÿ are this byte and another one.
_KINDS[0xC3] = _LEAD
_KINDS[0x80:0xC0] = _TAIL
# Second bytes of × and ÷, which are no letters, and of ß and ÿ, whose capitals are elsewhere.
_TIMES, _DIVIDED, _SHARP_S, _Y_DOTS = 0x97, 0xB7, 0x9F, 0xBF
_CASE = 32
_CAPITALS = {*range(ord("A"), ord("Z") + 1), *range(0x80, _SHARP_S)}
# Stand for the end of a text and for a word encoded on its own.
_STOP, _HOLE = 1, 2
_PIECES = "[a-zß-öø-ÿ]*[A-ZÀ-ÖØ-Þ]|[^A-Za-zÀ-ÖØ-öø-ÿ]"


def _byte_of_char() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies spell bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Gives the ids that the vocabulary file's own rules give."""

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer, models
        self.full = Tokenizer.from_file(path)
        self.full.no_padding()
        self.full.no_truncation()
        rules = json.loads(self.full.to_str())["model"]
        if rules["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} doesn't mark word ends with {WORD_END}")

        byte_of = _byte_of_char()

        def rewritten(token: str) -> str | None:
            """One character a byte; None for tokens of words left to the full rules."""
            ended = token.endswith(WORD_END) and token != WORD_END
            codes = [byte_of[c] for c in (token[:-len(WORD_END)] if ended else token)]
            if not _CAPITALS.isdisjoint(codes):
                return None
            kinds = [_KINDS[c] for c in codes]
            if any(k not in (_LETTER, _LEAD, _TAIL) for k in kinds[:-1] + kinds[-1:] * (not ended)) \
                    or ended and (kinds[-1] in (_LEAD, _OTHER) or codes[-1] in (_SHARP_S, _Y_DOTS)):
                return None
            if ended and kinds[-1] in (_LETTER, _TAIL):
                codes[-1] -= _CASE
            return "".join(map(chr, codes))

        special = {t.content for t in self.full.get_added_tokens_decoder().values()}
        names = {token: rewritten(token) for token in rules["vocab"] if token not in special}
        ids = {name: rules["vocab"][token] for token, name in names.items() if name is not None}
        merges = [(names[a], names[b]) for a, b in (m if isinstance(m, list) else m.split(" ") for m in rules["merges"])
                  if names[a] is not None and names[b] is not None and names[a] + names[b] in ids]
        # The encoder joins any two pieces that spell a token.  That equals the
        # merges as long as it knows only tokens that the merges arrive at.
        merged = models.BPE(vocab=ids, merges=merges)
        reached = {name.encode("latin-1"): i for name, i in ids.items()
                   if len(name) == 1 or len(merged.tokenize(name)) == 1}
        # Ids of words that went through the full rules.
        self.known: dict[str, list[int]] = {}
        size = self.full.get_vocab_size()
        self.stop, self.hole = size, size + 1
        self.encoder = tiktoken.Encoding("words", pat_str=_PIECES, special_tokens={}, mergeable_ranks={
            **reached, bytes([_STOP]): self.stop, bytes([_HOLE]): self.hole})

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts that lie in ``data`` between ``offsets``.  Each
        text is followed by a place for an end id; returns all ids in a row
        and the positions of these places."""
        raw = np.insert(data, offsets[1:], ord(" "))
        stops = offsets[1:] + np.arange(len(offsets) - 1)
        kind = _KINDS[raw]
        after = np.append(kind[1:], np.uint8(_SPACE))
        goes_on = (after == _LETTER) | (after == _LEAD)
        tail = kind == _TAIL
        last = ((kind == _LETTER) | tail) & ~goes_on
        led = np.append(False, kind[:-1] == _LEAD)
        other = (kind == _OTHER) | (kind == _MARK) & (after == _MARK) \
            | tail & (~led | (raw == _TIMES) | (raw == _DIVIDED) | last & ((raw == _SHARP_S) | (raw == _Y_DOTS)))

        kept = kind != _SPACE
        spaces = np.flatnonzero(~kept)
        odd = np.unique(np.searchsorted(spaces, np.flatnonzero(other)))
        begins, ends = np.append(0, spaces + 1)[odd], spaces[odd]
        words = [raw[a:b].tobytes().decode() for a, b in zip(begins, ends)]

        raw[(kind == _LETTER) | tail & (raw != _SHARP_S)] |= _CASE
        raw[last] -= _CASE
        for a, b in zip(begins, ends):
            kept[a + 1:b] = False
        raw[begins] = _HOLE
        raw[stops] = _STOP
        kept[stops] = True
        ids = np.array(self.encoder.encode_to_numpy(raw[kept].tobytes().decode(), disallowed_special=()))

        if words:
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            new = list(set(words).difference(self.known))
            self.known.update((word, e.ids) for word, e in zip(
                new, self.full.encode_batch_fast(new, add_special_tokens=False)))
            filling = [self.known[word] for word in words]
            counts = np.ones(len(ids), np.int64)
            counts[ids == self.hole] = [len(f) for f in filling]
            ids = np.repeat(ids, counts)
            ids[ids == self.hole] = list(chain.from_iterable(filling))
        return ids, np.flatnonzero(ids == self.stop)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)
