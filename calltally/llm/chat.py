"""Chat formatting: validate turn order with a role state machine, and render turns into segments with a template."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.llm.expressions import let

# Maps each state to its allowed roles and their next states. The first entry is the initial state.
ROLE_TRANSITIONS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``role_open``, the role, ``role_close``, the text and ``turn_close``.

    Within roles and texts, ``escape`` and each of the ``controls`` are encoded as ``escape`` plus a digit, which
    prevents marker injection and is reversible. Loss is computed on the texts of the ``loss_roles``, and also on
    their closing marker if ``loss_on_close`` is set.
    """

    role_open: str = "### "
    role_close: str = ":\n"
    turn_close: str = "</turn>\n"
    controls: Sequence[str] = ("###", "</turn>")
    escape: str = "\\"
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_close: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    accepting: Sequence[str] = ("answered",)

    def __post_init__(self) -> None:
        control_chars = "".join(self._role_controls)
        if (
            len(self.escape) != 1
            or self.escape in control_chars
            or any(map(str.isdigit, control_chars + self.escape))
        ):
            raise ValueError(
                "The escape must be one character, and no control string may hold it or a digit."
            )
        if len(self.controls) > 8 or not any(
            control in self.turn_close for control in self.controls
        ):
            raise ValueError(
                "There may be up to eight control strings, and turn_close must hold one."
            )
        for marker in (self.role_close, self.turn_close):
            if not marker or any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} is empty or ends as it begins, so it could not be found again."
                )
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if not target_states | set(self.accepting) <= set(self.transitions):
            raise ValueError("Every state needs an entry in transitions.")

    @property
    def _role_controls(self) -> list[str]:
        return [*self.controls, self.role_close]

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and closing marker as an array of ``(text, loss)`` structs."""
        is_loss_role = role.isin(list(self.loss_roles))
        header = F.concat(
            F.lit(self.role_open),
            self._escaped(role, self._role_controls),
            F.lit(self.role_close),
        )
        segments = [
            (header, F.lit(False)),
            (self._escaped(text, self.controls), is_loss_role),
            (F.lit(self.turn_close), is_loss_role & F.lit(self.loss_on_close)),
        ]
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation, or part of one, back into ``(role, text)`` turns."""

        def parse_turn(header_and_text: Column) -> Column:
            role = F.substr(header_and_text[0], F.lit(len(self.role_open) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(header_and_text[1]).alias("text"),
            )

        turns = F.array_remove(F.split(formatted, rf"\Q{self.turn_close}\E"), "")
        return F.transform(
            turns,
            lambda turn: let(F.split(turn, rf"\Q{self.role_close}\E", 2), parse_turn),
        )

    def unescape(self, text: Column) -> Column:
        for code, control in reversed(
            list(enumerate([self.escape, *self._role_controls]))
        ):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def _escaped(self, text: Column, controls: Sequence[str]) -> Column:
        for code, control in enumerate([self.escape, *controls]):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text


def render_segments(segments: Column) -> Column:
    """Concatenate segments into formatted text."""
    return F.array_join(segments["text"], "")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and validate each conversation's role order.

    Returns ``conv_id``, ``part``, ``n_turns``, ``segments`` (each a ``text`` and its ``loss`` flag), ``valid`` and
    ``problem``, the first role order error. Invalid conversations are still formatted. A conversation is one row
    unless its turn numbers reach ``turns_per_part``: it is then split into rows with increasing ``part``, so that no
    task has to hold all of a very long one. The validation result always applies to the whole conversation.

    A null text or role becomes an empty string, and turns with a null number form a final part. Turns with the same
    number are ordered by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` are dropped. Text
    is never truncated. Empty input returns no rows, and other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    parts = (
        turns.filter(F.col("conv_id").isNotNull())
        .select("conv_id", turn_number.alias("turn"), role, text)
        .groupBy("conv_id", F.expr(f"turn div {turns_per_part}").alias("part"))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segments = F.flatten(
        F.transform(
            sorted_turns, lambda turn: template.segments(turn["role"], turn["text"])
        )
    )
    formatted = parts.agg(F.count("*").alias("n_turns"), segments.alias("segments"))
    roles = parts.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role")))["role"].alias("roles")
    )
    return formatted.join(
        _validate_turn_order(roles, template).hint("shuffle_hash"), ["conv_id", "part"]
    )


def _validate_turn_order(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine over each part from every start state, then compose the results in conversation order."""
    states = list(template.transitions)
    state_names = F.array(*map(F.lit, states))

    def make_outcome(state: Column, problem: Column | None = None) -> Column:
        return F.struct(
            state.alias("state"), F.lit(problem).cast("string").alias("problem")
        )

    def apply_transition(acc: Column, role: Column) -> Column:
        state = acc["state"]
        result = F.when(acc["problem"].isNotNull(), acc)
        for source, next_states in enumerate(template.transitions.values()):
            for allowed_role, target in next_states.items():
                result = result.when(
                    (state == source) & (role == allowed_role),
                    make_outcome(F.lit(states.index(target))),
                )
        return result.otherwise(
            make_outcome(
                state,
                F.format_string("'%s' may not speak when %s", role, state_names[state]),
            )
        )

    def apply_part(acc: Column, part: Column) -> Column:
        return F.when(acc["problem"].isNotNull(), acc).otherwise(
            part["outcomes"][acc["state"]]
        )

    def get_problem(final_outcome: Column) -> Column:
        state_name = state_names[final_outcome["state"]]
        end_state_error = F.when(
            ~state_name.isin(list(template.accepting)),
            F.concat(F.lit("ends when "), state_name),
        )
        return F.coalesce(final_outcome["problem"], end_state_error)

    start_states = F.sequence(F.lit(0), F.lit(len(states) - 1))
    outcomes = F.transform(
        start_states,
        lambda start: F.aggregate("roles", make_outcome(start), apply_transition),
    )
    return (
        parts.select(
            "conv_id", F.struct("part", outcomes.alias("outcomes")).alias("run")
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
        .select(
            "conv_id",
            "runs.part",
            F.aggregate("runs", make_outcome(F.lit(0)), apply_part, get_problem).alias(
                "problem"
            ),
        )
        .select(
            "conv_id",
            F.explode("part").alias("part"),
            F.col("problem").isNull().alias("valid"),
            "problem",
        )
    )
