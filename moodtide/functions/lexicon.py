"""Default keyword rules for sentiment and content type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

NEGATIVE = "Negative"
NEUTRAL = "Neutral"
POSITIVE = "Positive"
SENTIMENTS = (NEGATIVE, NEUTRAL, POSITIVE)
PERSONAL = "Personal"


@dataclass(frozen=True)
class KeywordRules:
    """Keywords per label, in label priority order, with a default label for unmatched text."""

    keywords: Mapping[str, Sequence[str]]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All distinct labels the rules can assign, including the default."""
        return tuple(dict.fromkeys([*self.keywords, self.default]))


# Positive and negative sentiment keywords, in alphabetical order.
SENTIMENT_RULES = KeywordRules(
    keywords={
        POSITIVE: (
            "adorable amazing awesome best blessed cheers enjoy excited exciting fantastic fave goals grateful "
            "great happy joy like lit love smile sweet vibes winning wonderful woot yass"
        ).split(),
        NEGATIVE: (
            "angry annoying awful bad cringe disappointed dislike fail frustrated garbage hate meh miserable nope "
            "rage sad sucks terrible trash worst yikes"
        ).split(),
    },
    default=NEUTRAL,
)

# Keywords for each content type, in alphabetical order.
CONTENT_TYPE_RULES = KeywordRules(
    keywords={
        "Informational": (
            "analysis breaking check data details fact guide how info insight learn news report research thread "
            "tips update watch what"
        ).split(),
        "Promotional": (
            "bargain buy clearance contest coupon deal discount event exclusive free giveaway limited offer price "
            "promo sale save shop steal"
        ).split(),
        PERSONAL: "experience feel i me mine my opinion our personal self share story thought us vent we".split(),
        "Humor": (
            "banter comedy funny giggle hilarious humorous joke laugh lmao lol meme puns quirky rofl sarcastic "
            "silly witty"
        ).split(),
    },
    default="General",
)

# Maps each label column to the rules used to populate it.
DEFAULT_RULES = {"sentiment": SENTIMENT_RULES, "content_type": CONTENT_TYPE_RULES}
