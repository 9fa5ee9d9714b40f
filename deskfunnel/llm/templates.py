"""A chat template that delimits each turn and supports lossless round-trip parsing."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


# A template is any callable that renders turns to a string, such as a model's own Jinja template.
Template = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class MarkerTemplate:
    """Renders each turn as `opening`, role, `separator`, text, `closing`.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and one is
    inserted after the first character of each control string (a marker or a special token in
    `reserves`). Control strings must have at least two characters and no backslash.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserves: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"{self.opening}{self.escape(role)}{self.separator}{self.escape(text)}{self.closing}"
            for role, text in turns
        )

    def read(self, formatted: str) -> list[Turn]:
        """Parse text rendered by this template back into turns."""
        bodies = [
            turn.removesuffix(self.closing)
            for turn in formatted.split(self.opening)[1:]
        ]
        return [
            Turn(*map(self.unescape, body.split(self.separator))) for body in bodies
        ]

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no control strings."""
        text = text.replace("\\", "\\\\")
        for control in self._controls:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    @cached_property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserves
