SELECT unnest([
    'bitcoin', 'btc', 'ethereum', 'eth', 'crypto', 'blockchain', 'defi', 'nft', 'altcoin',
    'solana', 'xrp', 'binance', 'market', 'price', 'rally', 'crash', 'bull', 'bear'
]) AS keyword
