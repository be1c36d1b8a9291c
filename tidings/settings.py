"""Default settings for the service. Each job accepts the settings it uses as arguments."""

from datetime import timedelta

# Public crypto market news feeds, polled when no others are configured.
DEFAULT_FEEDS = (
    "https://www.coindesk.com/arc/outboundfeeds/rss/",
    "https://cointelegraph.com/rss",
    "https://decrypt.co/feed",
    "https://bitcoinmagazine.com/feed",
)

# An article is relevant to crypto markets if its text contains any of these as a substring.
KEYWORDS = (
    "bitcoin",
    "btc",
    "ethereum",
    "eth",
    "crypto",
    "blockchain",
    "defi",
    "nft",
    "altcoin",
    "solana",
    "xrp",
    "binance",
    "market",
    "price",
    "rally",
    "crash",
    "bull",
    "bear",
)

# Summaries are truncated to this many code points for publishing and scoring.
MAX_SUMMARY_LENGTH = 500

# Sentiment labels and the inclusive score thresholds for bullish and bearish.
BULLISH = "BULLISH"
BEARISH = "BEARISH"
NEUTRAL = "NEUTRAL"
LABELS = (BULLISH, BEARISH, NEUTRAL)
BULLISH_THRESHOLD = 0.05
BEARISH_THRESHOLD = -0.05

# Window size of the sentiment time series, and how long to wait for late data.
WINDOW_DURATION = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=10)

# Trigger intervals for the long-running jobs.
POLL_INTERVAL = timedelta(seconds=60)
SCORE_INTERVAL = timedelta(seconds=15)
MONITOR_INTERVAL = timedelta(seconds=30)
WRITE_INTERVAL = timedelta(seconds=60)
