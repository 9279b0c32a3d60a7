-- Hand-typed news lines without any white space, upper-cased; blank lines dropped.
SELECT seq, ticker FROM (
    SELECT seq, upper(regexp_replace(symbol,
        '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
        '', 'g')) AS ticker
    FROM tickers WHERE list_name = 'news'
) WHERE ticker <> ''
