"""Labelling functions (voters): built-in lexicons and regexes, and lexicons mined from labels."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.sources.storage import checkpoint

# Abusive words by category. A trailing * matches any suffix, and a trailing + any non-empty suffix.
LEXICONS = {
    category: words.split()
    for category, words in {
        "stupidity": "cretin* dimwit* dumb dumbass* halfwit* idiot* imbecile* moron* stupid",
        "contempt": "jerk jerks loser losers lowlife* pathetic scum scumbag* vermin worthless",
        "profanity": "asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit shitty",
        "German": "arschloch* dummkopf* vollidiot* wichser*",
        "French": "abruti* connard* connasse* crétin* salaud*",
        "Spanish": "cabrón estúpid+ gilipollas imbécil* pendej+",
    }.items()
}
# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "threat": r"(?i)\b(?:kill|hurt|strangle|stab|shoot) (?:you|yourself)\b",
    "death wish": r"(?i)\b(?:drop dead|go to hell|hope you die|you should die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|nobody likes you|i hate you|screw you)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{2,}[!,.]* +){4}",
    "exclamations": r"[!?]{3}",
}
# Mined terms are assigned round-robin to at most this many voters, so all votes fit in 63 bits.
MAX_MINED_VOTERS = 40
STEM_LENGTHS = range(3, 13)
# Lexicon matches needed to fully cover a toxic text; also the minimum gain for selecting a term.
LEXICON_MATCH_CAP = 3

# Word separators: non-alphanumeric ASCII and the common Unicode punctuation blocks.
_WORD_SEPARATORS = (
    r"\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\xbf\x{2000}-\x{206f}\x{3000}-\x{303f}"
)
_BREAK = f"[{_WORD_SEPARATORS}]"
_LETTER = f"[^{_WORD_SEPARATORS}]"


def _build_lexicon_pattern(terms: Sequence[str], times: int = 1) -> str:
    """Build a regex matching texts with at least `times` occurrences of words from `terms`."""
    alternation = "|".join(
        rf"\Q{term[:-1]}\E{_LETTER}{term[-1]}" if term[-1] in "*+" else rf"\Q{term}\E"
        for term in terms
    )
    repetitions = f"(?:{_BREAK}.*)?{_BREAK}(?:{alternation})" * (times - 1)
    return f"(?is)(?:^|{_BREAK})(?:{alternation}){repetitions}(?:$|{_BREAK})"


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class Voters:
    """One voter per lexicon and per pattern, plus three that count matches across all lexicons.

    The first voter votes clean when a text has no lexicon match. All others vote toxic. A voter
    that does not fire abstains.
    """

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.names) > 63 or not self.lexicons or not all(self.lexicons.values()):
            raise ValueError(
                "Use at least one word list, none empty, and at most 63 voters"
            )

    @classmethod
    def with_mined(cls, terms: Sequence[str]) -> "Voters":
        """Create the built-in voters plus voters for the mined `terms`."""
        groups = (terms[start::MAX_MINED_VOTERS] for start in range(MAX_MINED_VOTERS))
        return cls(
            LEXICONS | {f"mined {group[0]}": group for group in groups if group},
            PATTERNS,
        )

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [
            "no listed word",
            "two listed",
            "three listed",
            *self.lexicons,
            *self.patterns,
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix indicating which voters fire on each full text."""
        votes = np.zeros((len(texts), len(self.names)), bool)
        terms = [term for lexicon in self.lexicons.values() for term in lexicon]
        has_match = _matches(texts, _build_lexicon_pattern(terms))
        votes[:, 0] = ~has_match
        matched_texts = texts.filter(has_match)
        lexicon_patterns = [
            _build_lexicon_pattern(terms, 2),
            _build_lexicon_pattern(terms, 3),
            *map(_build_lexicon_pattern, self.lexicons.values()),
        ]
        for voter_index, pattern in enumerate(lexicon_patterns, 1):
            votes[has_match, voter_index] = _matches(matched_texts, pattern)
        for voter_index, pattern in enumerate(
            self.patterns.values(), 1 + len(lexicon_patterns)
        ):
            votes[:, voter_index] = _matches(texts, pattern)
        return votes


def count_lexicon_matches(votes: np.ndarray) -> np.ndarray:
    """Return the number of lexicon matches for each row of votes, capped at three."""
    return 1 - votes[:, 0] + votes[:, 1] + votes[:, 2]


def _find_candidate_terms(labelled_df: DataFrame, max_candidates: int) -> DataFrame:
    """Return the top terms by toxic minus clean count, with their toxic row ids and clean count."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(f"{_LETTER}+"), 0)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    texts = checkpoint(labelled_df.select(row_id, "is_toxic", words.alias("words")))
    occurrences = (
        texts.selectExpr("row", "is_toxic", "explode(words) as word")
        .withColumn("size", F.explode(F.lit([0, *STEM_LENGTHS])))
        .filter("size < length(word)")
        .withColumn("term", F.expr("if(size = 0, word, concat(left(word, size), '+'))"))
    )
    term_scores = occurrences.groupBy("term").agg(
        F.expr("sum(if(is_toxic, 1, -1)) as surplus")
    )
    ranked_terms = term_scores.filter(F.col("surplus") >= LEXICON_MATCH_CAP).orderBy(
        F.desc("surplus"), "term"
    )
    return (
        occurrences.join(
            F.broadcast(ranked_terms.limit(max_candidates)), "term", "semi"
        )
        .groupBy("term")
        .agg(
            F.expr("collect_list(if(is_toxic, row, null)) as toxic_rows"),
            F.expr("count_if(not is_toxic) as clean"),
        )
    )


def mine_terms(
    labelled_df: DataFrame, max_terms: int = 200, max_candidates: int = 3000
) -> list[str]:
    """Mine words and stems that cover the toxic texts in a bounded sample of (`text`, `is_toxic`).

    Spark counts every word and stem. Terms are then selected greedily from the top candidates by
    added coverage minus occurrences in clean texts, which excludes words that merely co-occur with
    insults. Ties favour whole words over stems, then longer stems over shorter ones.
    """
    rows = _find_candidate_terms(labelled_df, max_candidates).collect()
    rows.sort(key=lambda row: (row.term.endswith("+"), -len(row.term), row.term))
    candidates = {row.term: (Counter(row.toxic_rows), row.clean) for row in rows}
    uncovered = Counter(
        {row_id: LEXICON_MATCH_CAP for row in rows for row_id in row.toxic_rows}
    )
    terms = []
    while len(terms) < max_terms:
        gains = {
            term: gain
            for term, (toxic_matches, clean_count) in candidates.items()
            if (gain := (toxic_matches & uncovered).total() - clean_count)
            >= LEXICON_MATCH_CAP
        }
        if not gains:
            break
        terms.append(best_term := max(gains, key=gains.get))
        uncovered -= candidates[best_term][0]
        candidates = {
            term: candidates[term]
            for term in gains
            if not _terms_overlap(term, best_term)
        }
    return terms


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether two mined terms can match the same word."""
    pairs = (left, right), (right, left)
    return left == right or any(
        a.endswith("+") and b.startswith(a[:-1]) for a, b in pairs
    )
