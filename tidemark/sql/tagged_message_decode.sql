-- Every pipe-delimited feed message decoded into header, subject and named tag values.
SELECT seq, header, subject, Symbol, bid, ask, last, bidvol, volume, askvol, name, t30, pclose, low, timestamp, high, close, open FROM (
SELECT seq, received_at, tok[1] AS header, tok[2] AS subject,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '0')) + 1] AS Symbol,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '1')) + 1] AS bid,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '2')) + 1] AS ask,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '3')) + 1] AS last,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '16')) + 1] AS bidvol,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '17')) + 1] AS volume,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '19')) + 1] AS askvol,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '21')) + 1] AS name,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '30')) + 1] AS t30,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '31')) + 1] AS pclose,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '32')) + 1] AS low,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '33')) + 1] AS timestamp,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '37')) + 1] AS high,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '127')) + 1] AS close,
       tok[list_max(list_filter(range(3, len(tok), 2), lambda i: tok[i] = '133')) + 1] AS open
FROM (SELECT seq, received_at, string_split(message, '|') AS tok FROM tagged_messages)
)
