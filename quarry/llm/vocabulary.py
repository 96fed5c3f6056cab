"""Token ids of whole texts, and the bytes behind them, for public byte-pair vocabularies."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np

#: How the byte-level vocabulary cuts text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

#: White space in runs that the pattern's look-ahead can't take in one go: the engine runs out of stack from
#: about a million characters on.
LONG_BLANK = re.compile("[\t-\r \x85\xa0  -     　]{100000,}")


def token_bytes(ranks_file: bytes) -> dict[bytes, int]:
    """The tokens of a file of ranked tokens, with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


@lru_cache(maxsize=2)
def encoder(ranks_file: bytes):
    from tiktoken import Encoding
    ranks = token_bytes(ranks_file)
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def text_ids(ranks_file: bytes, text: str, special: bool = True) -> np.ndarray:
    """The ids of a whole text. With ``special`` the text's own end marks are one token each, else plain text.

    Very long runs of white space are encoded by themselves: the pattern ends a token before the last
    character of such a run, or behind it if nothing follows.
    """
    found = encoder(ranks_file)
    allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    if len(text) < 100_000:
        return found.encode_to_numpy(text, **allowed)
    out, at = [], 0
    for run in LONG_BLANK.finditer(text):
        last = run.end() == len(text) or special and text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        out += [found.encode_to_numpy(text[at:run.start()], **allowed),
                found._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*out, found.encode_to_numpy(text[at:], **allowed)]).astype(np.uint32)
