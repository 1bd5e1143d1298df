"""A small RFC 4180 line reader used as a test oracle."""


def field_count(line: str):
    """Number of fields of one CSV line, or None when its quotes are malformed."""
    count, i, n = 1, 0, len(line)
    at_field_start = True
    while i < n:
        ch = line[i]
        if at_field_start and ch == '"':
            i += 1
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
            if i < n and line[i] != ",":
                return None
            at_field_start = False
            continue
        if ch == ",":
            count += 1
            at_field_start = True
        elif ch == '"':
            return None
        else:
            at_field_start = False
        i += 1
    return count


def classify(line: str, width, is_header: bool):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return 0, "blank"
    fields = field_count(text)
    if is_header:
        return fields, "header"
    if fields is None:
        return None, "malformed"
    if width is None:
        return fields, "long"
    return fields, "ok" if fields == width else "short" if fields < width else "long"
