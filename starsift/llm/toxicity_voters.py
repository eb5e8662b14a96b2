"""Weak supervision labeling functions for toxicity. Each one fires on a text or abstains, and may be noisy."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import iter_byte_batches, sorted_distinct
from starsift.llm.terms import find_term_occurrences, words_to_terms

# English seed words, grouped by abuse category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile cretin halfwit dimwit",
    "contempt": "loser losers pathetic worthless clown clowns lowlife scumbag creep jerk",
    "disgust": "disgusting repulsive revolting vile filth filthy sickening",
    "dehumanising": "scum trash garbage vermin subhuman parasites degenerate degenerates",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bitch bastard cunt dickhead",
    "sexual_abuse": "slut sluts whore whores skank",
}
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|fool|loser|liar|disgrace|joke|pig)\b",
    "threat": r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy|strangle) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|go die|drop dead|hope you die|rot in hell)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|piss off|screw you|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t)",
    "shouting": r"[A-Z]{3} [A-Z]{3,}!{2}",
}


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicons (arrays of term hashes) and RE2 patterns. The vote bitmask has one bit for each, in that order."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bit order."""
        return [*self.lexicons, *self.patterns]

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask of the labeling functions that fire on each text."""
        terms = sorted_distinct(
            np.concatenate([np.empty(0, np.int64), *self.lexicons.values()])
        )
        term_masks = np.zeros(len(terms), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            term_masks[np.searchsorted(terms, lexicon)] |= 1 << bit

        vote_masks = np.zeros(len(texts), np.int64)
        for batch_slice, batch in iter_byte_batches(texts):
            row_indices, term_indices, _ = find_term_occurrences(batch, terms)
            np.bitwise_or.at(
                vote_masks[batch_slice], row_indices, term_masks[term_indices]
            )
        # Most texts match no pattern, so prefilter with a single pass of the combined regex.
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self.patterns.values()
        )
        row_indices = np.flatnonzero(_match_pattern(texts, combined_pattern))
        matched_texts = texts.take(row_indices)
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            vote_masks[row_indices[_match_pattern(matched_texts, pattern)]] |= 1 << bit
        return pa.array(vote_masks)


def hash_lexicons(lexicons: Mapping[str, str]) -> dict[str, np.ndarray]:
    """Convert lexicons of space-separated words to the term hash arrays that `LabelingFunctions` expects."""
    return {
        name: words_to_terms(pa.array(words.lower().split(), pa.string()))
        for name, words in lexicons.items()
    }


def _match_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
