-- One JSON object of decoded non-null fields per symbol, from its highest-seq message.
SELECT Symbol, '{' || concat_ws(',',
       CASE WHEN header IS NOT NULL THEN '"header":' || to_json(header) END,
       CASE WHEN subject IS NOT NULL THEN '"subject":' || to_json(subject) END,
       CASE WHEN Symbol IS NOT NULL THEN '"Symbol":' || to_json(Symbol) END,
       CASE WHEN bid IS NOT NULL THEN '"bid":' || to_json(bid) END,
       CASE WHEN ask IS NOT NULL THEN '"ask":' || to_json(ask) END,
       CASE WHEN last IS NOT NULL THEN '"last":' || to_json(last) END,
       CASE WHEN bidvol IS NOT NULL THEN '"bidvol":' || to_json(bidvol) END,
       CASE WHEN volume IS NOT NULL THEN '"volume":' || to_json(volume) END,
       CASE WHEN askvol IS NOT NULL THEN '"askvol":' || to_json(askvol) END,
       CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
       CASE WHEN t30 IS NOT NULL THEN '"t30":' || to_json(t30) END,
       CASE WHEN pclose IS NOT NULL THEN '"pclose":' || to_json(pclose) END,
       CASE WHEN low IS NOT NULL THEN '"low":' || to_json(low) END,
       CASE WHEN timestamp IS NOT NULL THEN '"timestamp":' || to_json(timestamp) END,
       CASE WHEN high IS NOT NULL THEN '"high":' || to_json(high) END,
       CASE WHEN close IS NOT NULL THEN '"close":' || to_json(close) END,
       CASE WHEN open IS NOT NULL THEN '"open":' || to_json(open) END) || '}' AS json
FROM (
  SELECT *, row_number() OVER (PARTITION BY Symbol ORDER BY seq DESC) AS rn FROM (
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
  ) WHERE Symbol IS NOT NULL
) WHERE rn = 1
