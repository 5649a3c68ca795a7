"""Pre-tokenize text into the words within which byte-level BPE merges are applied.

The letter and number categories depend on the regex engine's Unicode version. To keep token IDs stable,
the few characters that ``regex`` classifies differently from the ``tokenizers`` library are
matched using a placeholder from the category that ``tokenizers`` assigns them.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenization pattern used by byte-level tokenizers.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Placeholders for letters, numbers and other characters. None is special-cased by the pattern.
CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0"}
OTHER_PLACEHOLDER = "#"
# Unicode planes that contain letters and numbers, excluding surrogates.
SCRIPT_RANGES = (range(0xD800), range(0xE000, 0x40000))


@cache
def find_stand_ins() -> dict[int, str]:
    """Map each code point that the two regex engines classify differently to its placeholder."""
    # Import lazily so executors don't need tokenizers; they receive the result with the vocabulary.
    from tokenizers import Regex, normalizers

    characters = "".join(
        chr(code_point) for code_points in SCRIPT_RANGES for code_point in code_points
    )
    regex_only, tokenizers_only = {}, {}
    for char_class, placeholder in CLASS_PLACEHOLDERS.items():
        negated_class = f"[^{char_class}]+"
        regex_chars = set(regex.sub(negated_class, "", characters))
        tokenizers_chars = set(
            normalizers.Replace(Regex(negated_class), "").normalize_str(characters)
        )
        regex_only |= dict.fromkeys(regex_chars - tokenizers_chars, OTHER_PLACEHOLDER)
        tokenizers_only |= dict.fromkeys(tokenizers_chars - regex_chars, placeholder)
    return str.maketrans(regex_only | tokenizers_only)


def split_words(
    texts: pa.Array, special_tokens: Iterable[str], placeholders: dict[int, str]
) -> Iterator[list[str]]:
    """Split each text losslessly into words. Special tokens are split out first, each as a separate word."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    split_on_special = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    ).split
    placeholder_mask = [False] * len(texts)
    if placeholders:
        placeholder_mask = pc.match_substring_regex(
            texts, f"[{''.join(map(chr, sorted(placeholders)))}]"
        ).to_pylist()
    for text, needs_placeholders in zip(texts, placeholder_mask):
        words = []
        for index, part in enumerate(split_on_special(text.as_py())):
            if index % 2:
                words.append(part)
            elif needs_placeholders:
                words += [
                    part[slice(*match.span())]
                    for match in WORD_PATTERN.finditer(part.translate(placeholders))
                ]
            else:
                words += WORD_PATTERN.findall(part, concurrent=False)
        yield words
