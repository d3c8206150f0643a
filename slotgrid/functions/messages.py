"""Chat messages and their buttons as column expressions."""

import json
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Button:
    """A button's caption and the callback data sent to the bot when it is pressed."""

    text: str
    callback: str


@dataclass(frozen=True)
class MessageTemplate:
    """Message text with ``{field}`` placeholders and the inline keyboard shown below it."""

    text: str
    keyboard: tuple[tuple[Button, ...], ...] = ()

    def render(self, **fields: Column) -> Column:
        """Substitute field values verbatim. Placeholders inside values are not expanded."""
        parts = []
        for literal, name, format_spec, conversion in Formatter().parse(self.text):
            parts.append(F.lit(literal))
            if name is None:
                continue
            if name not in fields or format_spec or conversion:
                raise ValueError(
                    f"{self.text!r} may only use the plain fields {sorted(fields)}"
                )
            parts.append(fields[name].cast("string"))
        return F.concat_ws("", *parts)

    def reply_markup(self) -> Column:
        """Serialise the keyboard to the JSON format that the chat service expects."""
        rows = [
            [{"text": button.text, "callback_data": button.callback} for button in row]
            for row in self.keyboard
        ]
        markup = json.dumps(
            {"inline_keyboard": rows}, ensure_ascii=False, separators=(",", ":")
        )
        return F.lit(markup)

    def callbacks(self) -> Column:
        """Return the callback data of all buttons, from top to bottom."""
        callback_data = [button.callback for row in self.keyboard for button in row]
        return F.lit(callback_data).cast("array<string>")
