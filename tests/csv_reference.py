"""A plain-Python reading of delivered CSV lines, used as the brute-force
reference the Spark reader is tested against.  It walks each file's lines in
order with the quoted-CSV state machine."""

from __future__ import annotations


def split_record(text: str) -> list[str | None]:
    fields: list[str] = []
    cur: list[str] = []
    state = "start"  # start, plain, quoted, after_quote
    for ch in text:
        if state == "start":
            if ch == '"':
                state = "quoted"
                cur.append('"')
            elif ch == ",":
                fields.append("")
            else:
                state = "plain"
                cur.append(ch)
        elif state == "plain":
            if ch == ",":
                fields.append("".join(cur))
                cur = []
                state = "start"
            else:
                cur.append(ch)
        elif state == "quoted":
            if ch == '"':
                state = "after_quote"
            else:
                cur.append(ch)
        else:  # after_quote
            if ch == '"':
                cur.append('"')
                state = "quoted"
            elif ch == ",":
                fields.append("".join(cur))
                cur = []
                state = "start"
            else:
                # text after a closing quote is kept as written
                cur.append(ch)
                state = "plain"
    fields.append("".join(cur))
    out = []
    for f in fields:
        v = f[1:] if f.startswith('"') else f
        out.append(v if v != "" else None)
    return out


def _ends_in_quotes(text: str, inside: bool) -> bool:
    state = "quoted" if inside else "start"
    for ch in text:
        if state == "start":
            state = "quoted" if ch == '"' else ("start" if ch == "," else "plain")
        elif state == "plain":
            if ch == ",":
                state = "start"
        elif state == "quoted":
            if ch == '"':
                state = "after_quote"
        else:
            state = "quoted" if ch == '"' else ("start" if ch == "," else "plain")
    return state == "quoted"


def file_records(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(start line, record text) for one file's (line_no, line) pairs."""
    lines = sorted(lines)
    out: list[tuple[int, str]] = []
    inside = False
    cur_start, cur = None, []
    for no, line in lines:
        if no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if not inside:
            if cur_start is not None:
                out.append((cur_start, "\n".join(cur)))
                cur_start, cur = None, []
            if text == "":
                continue
            cur_start, cur = no, [text]
        else:
            cur.append(text)
        inside = _ends_in_quotes(text, inside)
    if cur_start is not None:
        out.append((cur_start, "\n".join(cur)))
    return out
