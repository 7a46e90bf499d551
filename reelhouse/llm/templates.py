"""A compiler for chat templates.

The template language is a small sandbox: text, ``{{ expression }}``, ``{% for x
in list %}``, ``{% if %}``/``{% else %}`` and ``{% generation %}``, which marks what
a model should learn to write. Expressions know names, fields of dictionaries,
text literals, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not`` and the filters given to
the compiler; there are no calls, no attributes of Python objects and no loops
without a list, so a template can't reach outside its data.

A template is parsed into a syntax tree, its constants are folded, and the rest
becomes nested Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
LEXEME = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[+.|()]))""")
ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template isn't written in the language."""


@dataclass(frozen=True)
class Node:
    """A part of the syntax tree: its kind, a value (text, name or operator) and its parts."""

    kind: str
    value: object = None
    parts: tuple = ()


class Output:
    """Rendered text, and the spans of it (start, end) that a model generates."""

    def __init__(self) -> None:
        self.chunks: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.chunks.append(text)
        self.size += len(text)


class Expression:
    """Parser of one expression, by precedence: or, and, not, comparison, +, filters."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            m = LEXEME.match(source, at)
            if not m:
                raise TemplateError(f"unknown text in expression: {source[at:]!r}")
            self.tokens.append(next((k, t) for k, t in zip(("text", "name", "sign"), m.groups()) if t is not None))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Node:
        node = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def binary(self, level: int) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.filtered()
        if level == 2 and self.take("not"):
            return Node("not", None, (self.binary(level),))
        left = self.binary(level + 1)
        while sign := self.take(*levels[level]):
            left = Node("binary", sign, (left, self.binary(level + 1)))
        return left

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def filtered(self) -> Node:
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
        elif self.tokens and self.tokens[0][0] == "text":
            node = Node("text", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), self.tokens.pop(0)[1][1:-1], flags=re.DOTALL))
        else:
            node = Node("name", self.name())
        while sign := self.take(".", "|"):
            node = Node("field" if sign == "." else "filter", self.name(), (node,))
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces = TAG.split(source)[::-1]

    def block(*ends: str) -> tuple[Node, str]:
        parts: list[Node] = []
        while pieces:
            piece = pieces.pop()
            if piece.startswith("{{"):
                parts.append(Node("print", None, (Expression(piece[2:-2]).whole(),)))
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return Node("block", None, tuple(parts)), word
                if word == "for":
                    name, _, items = rest.partition(" in ")
                    parts.append(Node("for", name.strip(), (Expression(items).whole(), block("endfor")[0])))
                elif word == "if":
                    then, end = block("else", "endif")
                    other = block("endif")[0] if end == "else" else Node("block")
                    parts.append(Node("if", None, (Expression(rest).whole(), then, other)))
                elif word == "generation":
                    parts.append(Node("generation", None, (block("endgeneration")[0],)))
                else:
                    raise TemplateError(f"unknown or misplaced tag {word!r}")
            elif piece:
                parts.append(Node("print", None, (Node("text", piece),)))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return Node("block", None, tuple(parts)), ""

    return block()[0]


def fold(node: Node, filters: dict[str, Callable[[str], str]]) -> Node:
    """Work out what doesn't depend on data: operators and filters on text, fixed branches, runs of text."""
    parts = tuple(fold(p, filters) for p in node.parts)
    fixed = bool(parts) and all(p.kind == "text" for p in parts)
    if node.kind in ("binary", "not", "filter") and fixed:
        value = expression(Node(node.kind, node.value, parts), filters)({})
        return Node("text", value) if isinstance(value, str) else Node("text", "true" if value else "")
    if node.kind == "if" and parts[0].kind == "text":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for p in (q for part in parts for q in (part.parts if part.kind == "block" else (part,))):
            if p.kind == "print" and joined and joined[-1].kind == "print" and p.parts[0].kind == joined[-1].parts[0].kind == "text":
                p = Node("print", None, (Node("text", joined.pop().parts[0].value + p.parts[0].value),))
            joined.append(p)
        parts = tuple(joined)
    return Node(node.kind, node.value, parts)


def expression(node: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], object]:
    """A closure that works out an expression from the template's variables."""
    parts = [expression(p, filters) for p in node.parts]
    value = node.value
    if node.kind == "text":
        return lambda data: value
    if node.kind == "name":
        return lambda data: data.get(value, "")
    if node.kind == "field":
        return lambda data: found.get(value, "") if isinstance(found := parts[0](data), dict) else ""
    if node.kind == "filter":
        if value not in filters:
            raise TemplateError(f"unknown filter {value!r}")
        return lambda data: filters[value](str(parts[0](data)))
    if node.kind == "not":
        return lambda data: not parts[0](data)
    a, b = parts
    return {
        "==": lambda data: a(data) == b(data),
        "!=": lambda data: a(data) != b(data),
        "+": lambda data: str(a(data)) + str(b(data)),
        "and": lambda data: a(data) and b(data),
        "or": lambda data: a(data) or b(data),
    }[value]


def statement(node: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[dict, Output], None]:
    """A closure that writes a part of the template."""
    if node.kind == "print":
        shown = expression(node.parts[0], filters)
        return lambda data, out: out.write(str(shown(data)))
    if node.kind == "block":
        steps = [statement(p, filters) for p in node.parts]

        def run_all(data: dict, out: Output) -> None:
            for step in steps:
                step(data, out)

        return run_all
    if node.kind == "generation":
        inner = statement(node.parts[0], filters)

        def mark(data: dict, out: Output) -> None:
            start = out.size
            inner(data, out)
            out.spans.append((start, out.size))

        return mark
    first, *rest = node.parts
    given, branches = expression(first, filters), [statement(p, filters) for p in rest]
    if node.kind == "if":
        return lambda data, out: branches[0 if given(data) else 1](data, out)

    def loop(data: dict, out: Output) -> None:
        for item in given(data) or ():
            branches[0]({**data, node.value: item}, out)

    return loop


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[[dict], Output]:
    """Compile a template once; the result renders any number of conversations."""
    known = filters or {}
    body = statement(fold(parse(source), known), known)

    def render(data: dict) -> Output:
        out = Output()
        body(data, out)
        return out

    return render
