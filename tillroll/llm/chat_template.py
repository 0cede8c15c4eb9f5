"""Render canonical turns as training text with a loss mask, and parse it back, in native Spark."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARS = 2**20


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is read per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _prefix_sums(lengths: Column, count: Column) -> Column:
    """Return the cumulative sums of `count` lengths, with a leading 0.

    Appending one sum at a time would copy the array on every step. This uses a Hillis-Steele scan
    instead, which doubles the stride on each pass and needs only O(log n) passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    steps = F.sequence(F.lit(0), F.length(F.bin(count)) - 1)
    return F.aggregate(steps, F.array_prepend(lengths, 0), scan_step)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Roles and text are escaped so they cannot be mistaken for markup: backslashes are doubled, and
    each marker or `reserved` string gets a backslash after its first character. This is reversible.

    A null turns array gives null; an empty one gives empty text. Null roles or text render empty.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError("a control string needs two characters and no backslash")

    @property
    def controls(self) -> list[str]:
        """The control strings, which never occur in escaped text."""
        markers = self.turn_start, self.role_end, self.turn_end
        return [control.strip() for control in (*markers, *self.reserved)]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        patterns = (
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns into a struct of ``text`` and ``loss_mask``.

        The mask has one span for the text of each turn whose role is in `trained_roles`, with a
        zero-based ``start`` and a ``length`` in code points.
        """

        def escape_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start), self.escape(turn.role), F.lit(self.role_end)
            )
            is_trained = turn.role.isin(*self.trained_roles).alias("is_trained")
            return F.struct(
                header.alias("head"), self.escape(turn.text).alias("body"), is_trained
            )

        def render_turn(turn: Column) -> Column:
            return F.concat(turn.head, turn.body, F.lit(self.turn_end))

        def build_mask(escaped_turns: Column, offsets: Column) -> Column:
            def build_span(turn: Column, start: Column) -> Column:
                start = (start + F.length(turn.head)).alias("start")
                return F.when(
                    turn.is_trained,
                    F.struct(start, F.length(turn.body).alias("length")),
                )

            return F.array_compact(F.zip_with(escaped_turns, offsets, build_span))

        def render_conversation(escaped_turns: Column) -> Column:
            texts = F.transform(escaped_turns, render_turn)
            offsets = _prefix_sums(
                F.transform(texts, lambda text: F.length(text)), F.size(escaped_turns)
            )
            text = F.array_join(texts, "")
            return F.struct(
                text.alias("text"),
                build_mask(escaped_turns, offsets).alias("loss_mask"),
            )

        return _evaluate_once(F.transform(turns, escape_turn), render_conversation)

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            content = F.substr(rendered_turn, F.lit(len(self.turn_start) + 1))
            role, body = (
                F.split(content, _quote_regex(self.role_end), 2)[i] for i in (0, 1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(text, _quote_regex(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, text: Column, loss_mask: Column) -> Column:
        """Extract, unescape and concatenate the spans of rendered text covered by the loss mask."""

        def extract_span(pages: Column, span: Column) -> Column:
            bounds = span.start, span.start + span.length

            def slice_page(page_index: Column) -> Column:
                start = F.greatest(bounds[0] - page_index * _PAGE_CHARS, F.lit(0))
                end = F.least(bounds[1] - page_index * _PAGE_CHARS, F.lit(_PAGE_CHARS))
                # Start one character early, because decoding would strip a leading byte-order mark.
                span_bytes = F.substring(
                    F.get(pages, page_index), 4 * start + 1, 4 * (end - start) + 4
                )
                return F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2))

            page_indices = F.sequence(
                *((bound / _PAGE_CHARS).cast("int") for bound in bounds)
            )
            return self.unescape(
                F.array_join(F.transform(page_indices, slice_page), "")
            )

        # UTF-32 uses four bytes per code point, so spans are located without scanning the text.
        # Encode one page at a time, because the encoder's buffers are several times its output.
        pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        return _evaluate_once(
            F.transform(
                pages, lambda page: F.encode(F.concat(F.lit(" "), page), "UTF-32")
            ),
            lambda utf32_pages: F.array_join(
                F.transform(loss_mask, lambda span: extract_span(utf32_pages, span)), ""
            ),
        )
