"""A plain-Python reading of the upload CSV rules, used as the expected result in tests."""

def parse_line(text):
    fields = []; i = 0; n = len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1; buf = []
            closed = False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j+1] == '"': buf.append('"'); j += 2; continue
                    closed = True; j += 1; break
                buf.append(text[j]); j += 1
            k = text.find(',', j) if closed else -1
            if not closed: k = -1
            after = text[j:] if k == -1 else text[j:k]
            fields.append(''.join(buf) + after)
            if k == -1: break
            i = k + 1
        else:
            k = text.find(',', i)
            if k == -1: fields.append(text[i:]); break
            fields.append(text[i:k]); i = k + 1
    return [f if f != '' else None for f in fields]

def convert(rows):
    files = {}
    for fn, ln, line in rows:
        files.setdefault(fn, []).append((ln, line))
    out = []; stats = {}
    for fn, ls in files.items():
        ls.sort()
        width = None; kept = []
        size = 0
        for ln, line in ls:
            size += len(line.encode('utf-8')) + 1
            t = line[:-1] if line.endswith('\r') else line
            if ln == 1 and t.startswith('\ufeff'): t = t[1:]
            if t == '': continue
            f = parse_line(t)
            if width is None: width = len(f)
            kept.append((ln, f))
        for ln, f in kept:
            vals = [f[i] if i < width and i < len(f) else None for i in range(8)]
            out.append((fn, ln, *vals))
        stats[fn] = (len(kept), width or 0, size)
    return out, stats
