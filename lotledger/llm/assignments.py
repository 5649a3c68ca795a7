"""Extract assigned names and their literal values from source code, configuration files and command lines.

One lexer handles all syntaxes because corpus text is not labeled by language. From each assignment operator,
it parses the name backwards and the value forwards, so skipping prose costs only a regex search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

# An operator, an opening tag, a call with a string, or a command whose first two words are a name and a value.
ASSIGNMENT_SITE = (
    r"""[=:]|<(?=[A-Za-z])|\((?=["'])|--(?=[A-Za-z])|\#define\b|ENV\b|setx\b"""
)
# Prefilter: text that matches none of these simpler patterns has no assignment site.
ASSIGNMENT_SITE_HINTS = ("=", ":", "<", r"""\(["']""", "--", "#define", "ENV", "setx")
NAME = r"[A-Za-z_$@][\w.$-]{0,100}"
OPERATOR = regex.compile(r"(?<![=!<>:])(?::=|=>|=(?!=)|:(?!:|//))[ \t]*+")
# Both target patterns match backwards from the operator. A type annotation may precede the equals sign.
TYPED_TARGET = regex.compile(
    rf"(?r)(?|({NAME})[ \t]*:[ \t]*(?:&?str|[Ss]tring|bytes|Final|[A-Z]\w*\[\w+\])"
    rf"|(?:var|const)[ \t]+({NAME})[ \t]+string)[ \t]*"
)
TARGET = regex.compile(rf"""(?r)({NAME})(?:\[\d*\]|["']?\]?)[ \t]*""")
# Calls that set a value or supply a default, with the key in the first argument or in the function name.
KEYED_CALL = regex.compile(
    rf"""(?<=\b(?i:set|put|add|get|fetch|define|env)\w{{0,30}})\(["']({NAME})["'],\s*+(?=["'`]|{NAME}\))"""
)
SETTER = regex.compile(r"(?<=\b(?:[Ss]et|[Ww]ith)(?:_|(?=[A-Z]))(\w{1,100}))\(")
XML_ELEMENT = regex.compile(rf"<({NAME})>\s*+([^<\s]++(?: ++[^<\s]++)*+)\s*+</\1>")
COMMAND = regex.compile(
    rf"(?<!\S)(?:--|(?:#define|ENV|setx)[ \t]++)({NAME})[ \t]++(?![-=:])"
)
URL_PASSWORD = regex.compile(r"://[^\s/:@]*+:([^\s/@]{1,256}+)@")

QUOTED_VALUE = regex.compile(
    r"""[bfru]{0,2}(?|"{3}((?:[^"]|"(?!""))*+)"{3}|'{3}((?:[^']|'(?!''))*+)'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`]*+)`)"""
)
UNQUOTED_VALUE = regex.compile(r"""\$\{\w++\}|[^\s"'`,;&(){}\[\]<>]++""")
REFERENCE = regex.compile(r"\$?\{(\w++)\}|\$(\w++)|%(\w++)%")
CONCATENATION = regex.compile(r"""\s*+\+\s*+(?=["'])|[ \t]*+(?:\+|\.\.?|\|\|)[ \t]*+""")
# Adjacent string literals inside parentheses are implicitly concatenated.
OPENING_PAREN = regex.compile(r"""\(\s*+(?=[bfru]{0,2}["'])""")
ADJACENT_STRING_GAP = regex.compile(r"""\s*+\+?\s*+(?=[bfru]{0,2}["'])""")
# The authentication scheme in an HTTP header, and the indented lines of a YAML block scalar.
AUTH_SCHEME = regex.compile(r"(?:Bearer|Basic) ++")
YAML_BLOCK_SCALAR = regex.compile(
    r"[|>][+-]?[ \t]*+\r?\n([ \t]++)(\S[^\r\n]*+(?:(?:\r?\n)++\1[^\r\n]++)*+)"
)
# The key fields and separator of a key-value entry such as ``name: X`` followed by ``value: Y``.
ENTRY_NAMES = ("name", "key")
ENTRY_GAP = regex.compile(r"""["']?,?\s*+["']?(?i:value)["']?[ \t]*+[=:]""")


class Literal(NamedTuple):
    """The span of a literal value as code point offsets, excluding quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A target name, the literals in its value, and the indices of earlier assignments the value references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in source order, resolving each reference to the latest assignment of that name.

    A ``name`` or ``key`` followed by a ``value``, as in manifests and XML settings, is parsed as one assignment.
    """
    assignments = []
    index_by_name = {}
    pending_key = None
    for name, literals, references in _iter_bindings(text, index_by_name):
        if (
            name.lower() in ENTRY_NAMES
            and len(literals) == 1
            and ENTRY_GAP.match(text, literals[0].end)
        ):
            if key_match := regex.fullmatch(
                NAME, text[literals[0].start : literals[0].end]
            ):
                pending_key = key_match[0]
                continue
        name, pending_key = pending_key or name, None
        assignments.append(
            Assignment(
                name,
                literals,
                [index_by_name[ref] for ref in references if ref in index_by_name],
            )
        )
        index_by_name[name.lstrip("$@")] = len(assignments) - 1
    return assignments


def _iter_bindings(
    text: str, index_by_name: dict[str, int]
) -> Iterator[tuple[str, list[Literal], list[str]]]:
    consumed_end = block_end = 0
    for site in regex.finditer(ASSIGNMENT_SITE, text):
        pos = site.start()
        if element := XML_ELEMENT.match(text, pos):
            yield element[1], [Literal(*element.span(2), True)], []
        elif url := URL_PASSWORD.match(text, pos):
            yield "password", [Literal(*url.span(1), True)], []
        elif pos >= consumed_end and (target := _parse_target(text, pos)):
            literals, references = _parse_value(text, target[1], index_by_name)
            if pos >= block_end and (block := YAML_BLOCK_SCALAR.match(text, target[1])):
                literals, block_end = [Literal(*block.span(2), True)], block.end()
            # Quoted values (e.g. connection strings) can contain nested assignments. Unquoted values are parsed once.
            consumed_end = max(
                (literal.end for literal in literals if not literal.quoted),
                default=consumed_end,
            )
            yield target[0], literals, references


def _parse_target(text: str, pos: int) -> tuple[str, int] | None:
    """Return the name assigned at ``pos`` and the start offset of its value, or None if there is no match."""
    if text[pos] == "(":
        call = KEYED_CALL.match(text, pos) or SETTER.match(text, pos)
        return call and (call[1], call.end())
    if command := COMMAND.match(text, pos):
        return command[1], command.end()
    if operator := OPERATOR.match(text, pos):
        target = (
            text[pos] == "=" and TYPED_TARGET.match(text, 0, pos)
        ) or TARGET.match(text, 0, pos)
        return target and (target[1], operator.end())
    return None


def _parse_value(
    text: str, pos: int, index_by_name: dict[str, int]
) -> tuple[list[Literal], list[str]]:
    """Extract literals and references from concatenated operands, stopping at a call or subscript."""
    literals = []
    references = []
    separator_pattern = CONCATENATION
    if open_paren := OPENING_PAREN.match(text, pos):
        pos = open_paren.end()
        separator_pattern = ADJACENT_STRING_GAP
    elif scheme := AUTH_SCHEME.match(text, pos):
        pos = scheme.end()
    while operand := QUOTED_VALUE.match(text, pos) or UNQUOTED_VALUE.match(text, pos):
        is_quoted = operand.lastindex is not None
        content = operand[int(is_quoted)]
        if not is_quoted and text.startswith(("(", "["), operand.end()):
            break
        references += ["".join(groups) for groups in REFERENCE.findall(content)]
        if not is_quoted and content in index_by_name:
            references.append(content)
        elif not REFERENCE.fullmatch(content):
            literals.append(Literal(*operand.span(int(is_quoted)), is_quoted))
        if not (separator := separator_pattern.match(text, operand.end())):
            break
        pos = separator.end()
    return literals, references
