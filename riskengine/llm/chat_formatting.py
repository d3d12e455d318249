"""Convert free-form chat transcripts into a canonical training format.

A hidden Markov model (HMM) labels each line of a transcript. The hidden state is the speaker's role
and whether the line starts a turn; the observations are speaker markers and line shape. Viterbi
decoding recovers turns even when markers are personal names, are missing, or appear inside a reply.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskengine.executors import ship_package

ROLES = ("system", "user", "assistant")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Common aliases for each role, in `ROLES` order.
_ROLE_ALIASES = (
    "system sys context developer",
    "user human q question instruction prompt customer client me",
    "assistant ai a answer response bot model agent",
)
_ROLE_BY_ALIAS = {
    alias: role
    for role, aliases in enumerate(_ROLE_ALIASES)
    for alias in aliases.split()
}

# Markers look like `Name:`, `### Name:`, `**Name:**`, `[name]` or `<|name|>`.
_NAME = r"([^\W\d_][\w.-]{0,23}(?: [\w.-]{1,24})?)"
_MARKER = re.compile(
    rf" {{0,3}}(?:(?:#{{1,4}} ?)?{_NAME}:|\*\*{_NAME}(?::\*\*|\*\*:)|\[{_NAME}\]:?|<\|?{_NAME}\|?>:?)"
    r"(?:\s+|$)"
)

# Line prefix types; values 0-2 are reserved for the three roles.
_FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _NO_MARKER, _IN_CODE = range(3, 8)

# Cardinality of each line feature: prefix type with context, length bucket and last character.
_FEATURE_SIZES = (8 * 3 * 2, 5, 4)
_NUM_STATES = 2 * len(ROLES)
_TABLE_ENDS = np.cumsum((_NUM_STATES, *_FEATURE_SIZES))

_RESULT_SCHEMA = """turns array<struct<role: string, text: string>>, rendered string,
    assistant_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class SpeakerModel:
    """HMM log probabilities. State 2r starts a turn of role r, and state 2r + 1 continues it."""

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "SpeakerModel":
        """Build a model from a count matrix.

        Row s holds the transition counts of state s, then its emission counts. The last row holds
        the initial state counts.
        """
        smoothed = counts + 0.1
        for role in range(len(ROLES)):
            smoothed[np.arange(_NUM_STATES + 1) // 2 != role, 2 * role + 1] = 0
        tables = np.split(smoothed, _TABLE_ENDS[:-1], axis=1)
        with np.errstate(divide="ignore"):
            log_probs = np.log(
                np.hstack(
                    [table / table.sum(axis=1, keepdims=True) for table in tables]
                )
            )
        return cls(
            log_probs[-1, :_NUM_STATES], log_probs[:-1, :_NUM_STATES], log_probs[:-1].T
        )

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path, given one row of features per line."""
        emission_scores = self.emissions[features].sum(axis=1)
        backpointers = np.zeros(emission_scores.shape, np.uint8)
        best_scores = self.starts + emission_scores[0]
        for i in range(1, len(emission_scores)):
            scores = best_scores[:, None] + self.transitions
            backpointers[i], best_scores = (
                scores.argmax(axis=0),
                scores.max(axis=0) + emission_scores[i],
            )
        states = [int(best_scores.argmax())]
        for prev_states in backpointers[:0:-1].tolist():
            states.append(prev_states[states[-1]])
        return states[::-1]

    def turns(self, transcript: str) -> list[dict]:
        lines = _lines(transcript)
        line_indices, features = _extract_line_features(lines)
        if not line_indices:
            return []
        states = self.likeliest_states(features)
        turn_starts = [
            (i, ROLES[state // 2])
            for i, state in zip(line_indices, states)
            if state % 2 == 0
        ]
        turns = []
        for (start, role), (end, _) in zip(
            turn_starts, [*turn_starts[1:], (len(lines), None)]
        ):
            marker = _MARKER.match(lines[start])
            text = "\n".join(lines[start:end])[marker.end() if marker else 0 :]
            turns.append({"role": role, "text": text.strip()})
        return turns


def fit_speaker_model(labelled_df: DataFrame) -> SpeakerModel:
    """Fit the HMM on the `segments` column, which holds each transcript as (`role`, `text`) structs.

    A segment is the raw text of one turn, including its marker; segments are joined by newlines.
    Rows that are null or contain a role outside `ROLES` are skipped. With no training data, the
    probabilities are uniform.
    """
    ship_package(labelled_df.sparkSession)
    partial_counts = labelled_df.select("segments").mapInArrow(
        _count_events, "cell bigint, events bigint"
    )
    counts = np.zeros((_NUM_STATES + 1, _TABLE_ENDS[-1]))
    for flat_index, event_count in (
        partial_counts.groupBy("cell").sum("events").collect()
    ):
        counts.flat[flat_index] = event_count
    return SpeakerModel.from_counts(counts)


def format_chats(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse `transcript` and add the `turns`, `rendered` (ChatML) and `assistant_spans` columns.

    The spans are the code point ranges to train on: each reply with its end token. Control
    tokens in the text are escaped so that they cannot inject a turn.

    A null or blank transcript has no turns and renders as an empty string. Each row is decoded
    independently and in full. Existing columns with those three names are overwritten; all other
    columns pass through.
    """
    ship_package(transcripts.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def format_chat_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_render_chatml(model.turns(text.as_py() or "")) for text in texts],
            arrow_type,
        )

    chat = format_chat_udf(F.make_valid_utf8("transcript"))
    return transcripts.withColumns({name: chat[name] for name in result_schema.names})


def _lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _extract_line_features(lines: Sequence[str]) -> tuple[list[int], np.ndarray]:
    """Return the indices of non-blank lines and their features, encoded as count matrix columns."""
    line_indices = []
    observations = []
    prefix_by_name = {}
    in_code = False
    fences = [
        i for i, line in enumerate(lines) if "```" in line and line.count("```") % 2
    ]
    paired_fences = set(fences[: len(fences) // 2 * 2])
    for i, line in enumerate(lines):
        if not (text := line.strip()):
            continue
        prefix = _IN_CODE if in_code else _NO_MARKER
        if not in_code and (marker := _MARKER.match(line)):
            name = marker[marker.lastindex].lower()
            if (prefix := _ROLE_BY_ALIAS.get(name)) is None:
                prefix = prefix_by_name.setdefault(
                    name, min(_FIRST_NAME + len(prefix_by_name), _OTHER_NAME)
                )
        in_code ^= i in paired_fences
        follows_blank = not line_indices or line_indices[-1] < i - 1
        line_indices.append(i)
        length_bucket = min(len(text).bit_length() // 2, 4)
        ending = "?.:".find(text[-1]) + 1
        observations.append((2 * prefix + follows_blank, length_bucket, ending))
    features = np.array(observations, np.int64).reshape(-1, len(_FEATURE_SIZES))
    # Blank lines and names are weak signals when roles are explicit, and strong signals otherwise.
    prefixes = set((features[:, 0] // 2).tolist())
    marker_style = 0 if prefixes & {1, 2} else 1 if _SECOND_NAME in prefixes else 2
    features[:, 0] = 3 * features[:, 0] + marker_style
    return line_indices, features + _TABLE_ENDS[:-1]


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_NUM_STATES + 1, _TABLE_ENDS[-1]), np.int64)
    for segments in (row.as_py() for batch in batches for row in batch["segments"]):
        if not segments or not all(
            segment and segment["role"] in ROLES for segment in segments
        ):
            continue
        turn_lines = [_lines(segment["text"] or "") for segment in segments]
        line_indices, features = _extract_line_features(
            [line for lines in turn_lines for line in lines]
        )
        turn_ids = np.repeat(
            np.arange(len(turn_lines)), [len(lines) for lines in turn_lines]
        )[line_indices]
        roles = np.array([ROLES.index(segment["role"]) for segment in segments])
        states = 2 * roles[turn_ids] + (np.diff(turn_ids, prepend=-1) == 0)
        np.add.at(counts, (np.append(_NUM_STATES, states)[:-1], states), 1)
        np.add.at(counts, (states[:, None], features), 1)
    yield pa.record_batch(
        {"cell": np.flatnonzero(counts), "events": counts[counts > 0]}
    )


def _render_chatml(turns: list[dict]) -> dict:
    parts, spans, offset = [], [], 0
    for turn in turns:
        header = f"{TURN_START}{turn['role']}\n"
        body = turn["text"].replace("<|im_", "< |im_") + TURN_END
        if turn["role"] == "assistant":
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return {"turns": turns, "rendered": "".join(parts), "assistant_spans": spans}
