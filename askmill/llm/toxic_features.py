"""Dense toxicity features and the lexicons used to compute them.

A lexicon maps terms to weights. One is a fixed list of common insults, and two are learned from
labels: one of whole words, and one of word stems, which generalize to inflected forms.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askmill.llm.execution import run_start_mask
from askmill.llm.words import EncodedWords, count_matches, matches, split_words

# Common insults and profanity in English, German, French and Spanish.
INSULTS = """
    asshole assholes bastard bastards bitch bitches bullshit clown clowns cretin cunt dickhead disgusting
    dumb dumbass fuck fucker fucking idiot idiotic idiots imbecile jackass jerk loser losers moron moronic
    morons motherfucker pathetic prick scum scumbag shit slut stupid trash twat wanker whore worthless
    abschaum arschloch dummkopf hurensohn miststück scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile merde ordure salaud salope
    cabrón estúpida estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves you're youre u ur
    du dich dir dein deine euch
    tu toi tes vous votre
    tú usted ustedes vosotros eres
""".split()

# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

PROXIMITY_WINDOW = 4
STEM_LENGTHS = (5, 7)
STEM_MARKER = "*"

# Learned weights are log odds relative to the base rate. Terms at or above this threshold are rare in clean texts.
STRONG_WEIGHT_THRESHOLD = 2.5

FEATURE_NAMES = (
    "insults",
    "insult_density",
    *(
        f"{lexicon}_{name}"
        for lexicon in ("word", "stem")
        for name in ("density", "strong", "strong_density", "max")
    ),
    "abuse_near_second_person",
    "second_person_density",
    "capital_share",
    "shouted_word_share",
    "exclamation_density",
    "punctuation_share",
    "obfuscation_rate",
    "log_words",
)

_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^[@$]\pL\pL"


def normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and decode leetspeak. Return the words and a mask of the obfuscated ones."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)
    is_obfuscated = matches(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = [
        word.translate(LEETSPEAK_TABLE)
        for word in normalized.filter(pa.array(is_obfuscated)).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            normalized, pa.array(is_obfuscated), pa.array(deobfuscated, normalized.type)
        ),
        is_obfuscated,
    )


def extract_stems(words: pa.Array) -> list[pa.Array]:
    """Truncate words to each of ``STEM_LENGTHS``, appending a marker so that stems do not collide with whole words."""
    marker = pa.scalar(STEM_MARKER, words.type)
    separator = pa.scalar("", words.type)
    return [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), marker, separator
        )
        for length in STEM_LENGTHS
    ]


def count_document_frequencies(
    texts: pa.Array, groups: np.ndarray, group_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and stems in ``texts`` and their document frequencies per group."""
    words = split_words(texts)
    normalized, _ = normalize_words(words.vocabulary)
    term_arrays = [normalized, *extract_stems(normalized)]
    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    num_terms = max(len(terms.dictionary), 1)
    text_indices = words.owners()
    counts = np.zeros(num_terms * group_count, np.int64)
    for term_ids in terms.indices.to_numpy().reshape(len(term_arrays), len(normalized)):
        pairs = np.sort(text_indices * num_terms + term_ids[words.codes])
        pairs = pairs[run_start_mask(pairs)]
        counts += np.bincount(
            pairs % num_terms * group_count + groups[pairs // num_terms],
            minlength=len(counts),
        )
    return (
        terms.dictionary,
        counts.reshape(num_terms, group_count)[: len(terms.dictionary)],
    )


def extract_text_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Texts with no words get all zeros."""
    words = split_words(texts)
    normalized, is_obfuscated = normalize_words(words.vocabulary)
    word_counts = np.maximum(words.counts, 1)
    terms = pa.array(list(lexicon), normalized.type)
    weights = np.array([*lexicon.values(), 0.0])

    def lookup_weights(candidates: pa.Array) -> np.ndarray:
        return weights[pc.index_in(candidates, terms).fill_null(len(terms)).to_numpy()]

    def is_in_list(
        word_list: list[str], candidates: pa.Array = normalized
    ) -> np.ndarray:
        return pc.is_in(candidates, pa.array(word_list, normalized.type)).to_numpy(
            zero_copy_only=False
        )

    word_weights = lookup_weights(normalized)
    stem_weights = np.max(
        [lookup_weights(stem) for stem in extract_stems(normalized)], axis=0
    )
    is_insult = is_in_list(INSULTS)
    is_second_person = is_in_list(SECOND_PERSON_WORDS)
    uppercase_counts = count_matches(words.vocabulary, r"\p{Lu}")
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    char_counts = np.maximum(words.sum_by_text(word_lengths), 1)
    insult_counts = words.sum_by_text(is_insult)
    return np.column_stack(
        [
            insult_counts,
            insult_counts / word_counts,
            *_extract_lexicon_features(words, word_weights),
            *_extract_lexicon_features(words, stem_weights),
            _count_nearby_words(
                words,
                is_insult | (word_weights >= STRONG_WEIGHT_THRESHOLD),
                is_second_person,
            ),
            words.sum_by_text(is_second_person) / word_counts,
            words.sum_by_text(uppercase_counts) / char_counts,
            words.sum_by_text(
                (uppercase_counts > 2) & (2 * uppercase_counts > word_lengths)
            )
            / word_counts,
            words.sum_by_text(pc.count_substring(words.vocabulary, "!").to_numpy())
            / word_counts,
            words.sum_by_text(count_matches(words.vocabulary, "[[:punct:]]"))
            / char_counts,
            words.sum_by_text(is_obfuscated) / word_counts,
            np.log1p(words.counts),
        ]
    )


def _extract_lexicon_features(
    words: EncodedWords, weights: np.ndarray
) -> list[np.ndarray]:
    positions = np.flatnonzero((weights > 0)[words.codes])
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    matched_weights = weights[words.codes[positions]]
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    strong_counts = np.bincount(
        text_indices[matched_weights >= STRONG_WEIGHT_THRESHOLD], minlength=num_texts
    )
    max_weights = np.zeros(num_texts)
    np.maximum.at(max_weights, text_indices, matched_weights)
    return [
        np.bincount(text_indices, matched_weights**2, num_texts) / word_counts,
        strong_counts,
        strong_counts / word_counts,
        max_weights,
    ]


def _count_nearby_words(
    words: EncodedWords, is_target: np.ndarray, is_anchor: np.ndarray
) -> np.ndarray:
    """Count each text's target words that are within ``PROXIMITY_WINDOW`` words of an anchor word in the same text."""
    target_positions = np.flatnonzero(is_target[words.codes])
    anchor_positions = np.flatnonzero(is_anchor[words.codes])
    text_indices = np.searchsorted(words.bounds, target_positions, "right") - 1
    window_starts = np.maximum(
        target_positions - PROXIMITY_WINDOW, words.bounds[text_indices]
    )
    window_ends = np.minimum(
        target_positions + PROXIMITY_WINDOW + 1, words.bounds[text_indices + 1]
    )
    is_near_anchor = np.searchsorted(anchor_positions, window_ends) > np.searchsorted(
        anchor_positions, window_starts
    )
    return np.bincount(text_indices[is_near_anchor], minlength=len(words.counts))
