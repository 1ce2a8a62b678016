"""Chat formatting with prefix trees, so that turns in a shared prefix are emitted only once.

Conversations with the same first turn are merged into a tree of turns, which is flattened
depth-first into one training sequence. Each token keeps its position in the original conversation,
and each turn lists its ancestors' token spans, the only tokens it may attend to besides its own.
The model's output is therefore the same as if each conversation were processed separately.

A single system prompt may start a third of all conversations. To handle this skew, conversations
with the same root are sorted, which makes the longest shared prefixes adjacent, and then split into
size-bounded trees that each repeat the root.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.llm.arrays import changes
from lakeward.llm.bpe import Tokenizer
from lakeward.llm.conversations import split_conversations
from lakeward.llm.tasks import (
    Columns,
    as_columns,
    map_blocks,
    map_batches,
    iter_rows,
    materialize_stage,
)
from lakeward.operators.joins import salted_lookup_join
from lakeward.operators.numbering import number_rows

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, part: bigint, last_turn: int>>, tree_id bigint"""

Turn = tuple[str, str]
_TurnKey = tuple[int | None, int | None]

_TOKENS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``<turn>role<text>text</turn>`` plus a newline, with configurable tags.

    In roles and texts, backslashes are doubled and a backslash is inserted after the ``<`` of each
    tag, so content cannot be mistaken for a tag and escaping is always reversible.
    """

    turn_tag: str = "turn"
    text_tag: str = "text"
    trained_roles: tuple[str, ...] = ("assistant",)

    def format(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        prefix = f"<{self.turn_tag}>{self.escape(role)}<{self.text_tag}>"
        return prefix, self.escape(text), f"</{self.turn_tag}>\n"

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        matches = self._turn.findall(formatted)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]

    def escape(self, text: str) -> str:
        return self._special.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text)

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile(
            rf"\\|<(?=/?{re.escape(self.turn_tag)}>|{re.escape(self.text_tag)}>)"
        )

    @cached_property
    def _turn(self) -> re.Pattern:
        turn = re.escape(self.turn_tag)
        text = re.escape(self.text_tag)
        return re.compile(f"<{turn}>(.*?)<{text}>(.*?)</{turn}>\n", re.DOTALL)


def build_prefix_trees(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    max_conversations: int = 32,
    max_tokens: int = 32_768,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Build `TREE_SCHEMA` rows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_mask`` covers exactly the escaped text of the template's trained roles. Each conversation
    is stored whole in one tree, and gets its own tree if it exceeds ``max_tokens``. The exception
    is a conversation larger than ``part_bytes``: `split_conversations` splits it at turn
    boundaries, and each part becomes a separate sequence. No turns are dropped. Trees and their ids
    are independent of the input partitioning.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. Empty input produces no trees.
    """
    turns = split_conversations(turns, part_bytes)
    ranks = _rank_conversations(turns, max_conversations)
    join_condition = F.expr("conv_id <=> seated_id AND part <=> seated_part")
    ranked_turns = (
        turns.join(ranks, join_condition)
        .drop("seated_id", "seated_part")
        .repartition("family")
    )
    sorted_turns = ranked_turns.sortWithinPartitions(
        "seat", F.asc_nulls_last("turn"), "role", "text"
    )
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(tokenizer)
    build_fn = partial(
        _build_tree_batches,
        tokenizer=tokenizer_bc,
        template=template,
        max_tokens=max_tokens,
    )
    return map_batches(sorted_turns.drop("turn"), build_fn, TREE_SCHEMA)


def decode_conversations(
    trees: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    Returns ``conv_id``, ``part``, ``tree_id``, the ``formatted`` text, the ``turns`` parsed from
    it, and ``trained_text``, the unescaped text covered by the loss mask. A split conversation has
    one row per part.
    """
    schema = (
        "conv_id bigint, part bigint, tree_id bigint, formatted string, "
        "turns array<struct<role: string, text: string>>, trained_text string"
    )
    tokenizer_bc = trees.sparkSession.sparkContext.broadcast(tokenizer)
    decode_fn = partial(_decode_trees, tokenizer=tokenizer_bc, template=template)
    input_df = trees.select(
        "input_ids", "loss_mask", "turns", "conversations", "tree_id"
    )
    return map_blocks(input_df, decode_fn, schema)


def _rank_conversations(turns: DataFrame, max_conversations: int) -> DataFrame:
    """Assign each conversation a rank by turn hashes (``seat``) and a group id (``family``)."""
    turn_hashes_sql = "sort_array(collect_list(struct(isnull(turn), turn, xxhash64(role, text) AS digest)))"
    paths = turns.groupBy("conv_id", "part").agg(
        *alias_expressions(path=f"{turn_hashes_sql}.digest")
    )
    numbered = number_rows(paths, ["path", "conv_id", "part"], "seat")
    key_exprs = "conv_id AS seated_id", "part AS seated_part"
    ranks = materialize_stage(
        numbered.selectExpr(*key_exprs, "seat", "path[0] AS root")
    )
    min_ranks = materialize_stage(
        ranks.groupBy("root").agg(*alias_expressions(first="min(seat)"))
    )
    group_id_sql = f"seat - (seat - first) % {max_conversations} AS family"
    return materialize_stage(
        salted_lookup_join(ranks, min_ranks, ["root"])
        .selectExpr("*", group_id_sql)
        .drop("root", "first")
    )


@dataclass
class _Node:
    """A prefix tree node holding one turn's tokens and its child turns."""

    ids: np.ndarray
    loss: np.ndarray
    children: dict[Turn, "_Node"]
    ending: list[_TurnKey]


class _PrefixTree:
    def __init__(self, tree_id: int, tokenizer: Tokenizer, template: ChatTemplate):
        self.tree_id = tree_id
        self.tokenizer = tokenizer
        self.template = template
        self.roots: dict[Turn, _Node] = {}
        self.size = 0

    def add(self, key: _TurnKey, turns: list[Turn], max_tokens: int) -> bool:
        """Insert a conversation, or return False if its new tokens overflow a non-empty tree."""
        children, prefix_len = self.roots, 0
        while prefix_len < len(turns) and turns[prefix_len] in children:
            node = children[turns[prefix_len]]
            children, prefix_len = node.children, prefix_len + 1
        branch = [self._encode(*turn) for turn in turns[prefix_len:]]
        n_new_tokens = sum(len(new_node.ids) for new_node in branch)
        if self.size and n_new_tokens and self.size + n_new_tokens > max_tokens:
            return False
        for turn, node in zip(turns[prefix_len:], branch):
            children[turn] = node
            children = node.children
        node.ending.append(key)
        self.size += n_new_tokens
        return True

    def lay_out(self) -> dict:
        """Flatten the tree depth-first into a `TREE_SCHEMA` row."""
        nodes = []
        positions = []
        turns = []
        conversations = []
        start = 0
        stack = [(node, 0, []) for node in reversed(self.roots.values())]
        while stack:
            node, depth, ancestors = stack.pop()
            end = start + len(node.ids)
            conversations += [(*key, len(turns)) for key in node.ending]
            turns.append((start, end, ancestors))
            nodes.append(node)
            positions.append(np.arange(depth, depth + len(node.ids), dtype=np.int32))
            if ancestors and ancestors[-1][1] == start:
                path = [*ancestors[:-1], (ancestors[-1][0], end)]
            else:
                path = [*ancestors, (start, end)]
            child_depth = depth + len(node.ids)
            stack += [
                (child, child_depth, path) for child in reversed(node.children.values())
            ]
            start = end
        return {
            "input_ids": np.concatenate([node.ids for node in nodes]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([node.loss for node in nodes]),
            "turns": turns,
            "conversations": conversations,
            "tree_id": self.tree_id,
        }

    def _encode(self, role: str, text: str) -> _Node:
        # Tokenize each segment separately so that no token crosses a loss mask boundary.
        segments = [
            self.tokenizer.encode_ordinary(segment)
            for segment in self.template.format(role, text)
        ]
        is_trained = [False, role in self.template.trained_roles, False]
        loss_mask = np.repeat(is_trained, [len(segment) for segment in segments])
        return _Node(np.concatenate(segments), loss_mask, {}, [])


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    template: ChatTemplate,
    max_tokens: int,
) -> Iterator[Columns]:
    def iter_trees() -> Iterator[_PrefixTree]:
        conversation_key = itemgetter("seat", "conv_id", "part")
        for first_rank, group_rows in groupby(iter_rows(batches), itemgetter("family")):
            tree = _PrefixTree(first_rank, tokenizer.value, template)
            for (rank, conv_id, part), turn_rows in groupby(
                group_rows, conversation_key
            ):
                turns = [(row["role"], row["text"]) for row in turn_rows]
                while not tree.add((conv_id, part), turns, max_tokens):
                    yield tree
                    tree = _PrefixTree(rank, tokenizer.value, template)
            yield tree

    buffer, n_tokens = [], 0
    for tree in iter_trees():
        buffer.append(tree.lay_out())
        n_tokens += tree.size
        if n_tokens >= _TOKENS_PER_BATCH:
            yield as_columns(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield as_columns(buffer)


def _decode_trees(
    block: pa.RecordBatch, tokenizer: Broadcast, template: ChatTemplate
) -> Columns:
    rows = []
    tree_metadata = block.select(["turns", "conversations", "tree_id"]).to_pylist()
    for tree, ids, mask in zip(tree_metadata, block["input_ids"], block["loss_mask"]):
        ids = ids.values.to_numpy()
        mask = mask.values.to_numpy(zero_copy_only=False)
        for conversation in tree["conversations"]:
            last_turn = tree["turns"][conversation["last_turn"]]
            spans = [*last_turn["ancestors"], last_turn]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            # The loss mask always starts with False, so the odd-indexed runs are the trained ones.
            trained_runs = np.split(
                ids[indices], np.flatnonzero(changes(mask[indices]))[1:]
            )[1::2]
            formatted, *trained_texts = tokenizer.value.decode(
                pa.array([ids[indices], *trained_runs])
            )
            rows.append(
                {
                    "conv_id": conversation["conv_id"],
                    "part": conversation["part"],
                    "tree_id": tree["tree_id"],
                    "formatted": formatted,
                    "turns": template.parse(formatted),
                    "trained_text": "".join(map(template.unescape, trained_texts)),
                }
            )
    return as_columns(rows)
