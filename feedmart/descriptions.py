"""Descriptions of the published models and their columns, stored as catalog comments."""

from typing import NamedTuple

from feedmart.schemas import DIM_COMICS, DIM_DATE, FACT, RAW, STAGING_VIEW


class ModelDescription(NamedTuple):
    """A model's one-sentence summary and its column descriptions, in schema order."""

    summary: str
    columns: dict[str, str]


_ID_DESCRIPTION = "The comic's number in the feed."
_LOADED_AT_DESCRIPTION = "When the comic was loaded, in UTC."
_PUBLISHED_DATE_DESCRIPTION = (
    "Day of publication; null if year, month and day form no real date."
)
_TEXT_DESCRIPTIONS = {
    "title": "The comic's headline, without white space at its ends.",
    "safe_title": "The headline in plain characters.",
    "img_url": "Address of the picture, exactly as the feed sent it.",
    "alt_text": "Text shown when a reader points at the picture.",
    "transcript": "The comic's dialogue and scenes in words, where the feed has them.",
}

DESCRIPTIONS = {
    RAW.name: ModelDescription(
        "One cleaned record per comic, as it was first loaded from the feed.",
        {
            "num": _ID_DESCRIPTION,
            **_TEXT_DESCRIPTIONS,
            "year": "Year of publication, as sent.",
            "month": "Month of publication, as sent.",
            "day": "Day of the month of publication, as sent.",
            "inserted_at": _LOADED_AT_DESCRIPTION,
        },
    ),
    STAGING_VIEW: ModelDescription(
        "The raw comics under the names that the marts use, with a real publication date.",
        {
            "comic_id": _ID_DESCRIPTION,
            **_TEXT_DESCRIPTIONS,
            "published_year": "Year of publication, as stored.",
            "published_month": "Month of publication, as stored.",
            "published_day": "Day of the month of publication, as stored.",
            "published_date": _PUBLISHED_DATE_DESCRIPTION,
            "inserted_at": _LOADED_AT_DESCRIPTION,
        },
    ),
    DIM_COMICS.name: ModelDescription(
        "One row per comic, dated or not, with the title lengths that drive its cost.",
        {
            "comic_id": _ID_DESCRIPTION,
            **_TEXT_DESCRIPTIONS,
            "published_date": _PUBLISHED_DATE_DESCRIPTION,
            "title_letter_count": "Letters A to Z in the title, in either case.",
            "title_char_count": "Unicode code points in the title.",
            "inserted_at": _LOADED_AT_DESCRIPTION,
        },
    ),
    DIM_DATE.name: ModelDescription(
        "One row per day on which a comic appeared, and a null row if any comic is undated.",
        {
            "date_key": "Year, month and day as eight digits; facts refer to it.",
            "published_date": "The calendar day.",
            "published_year": "The day's year.",
            "published_month": "The day's month, 1 to 12.",
            "published_day": "The day's number within its month.",
            "day_of_week": "0 for Sunday up to 6 for Saturday.",
            "quarter": "The day's quarter of the year, Q1 to Q4.",
            "day_name": "The weekday's full English name.",
            "day_of_year": "The day's number within its year, 1 to 366.",
            "is_weekend": "Whether the day is a Saturday or a Sunday.",
        },
    ),
    FACT.name: ModelDescription(
        "One row per dated comic, with what it cost and how it was received.",
        {
            "fact_id": "The comic's number and its date key, joined by a hyphen.",
            "comic_id": "The comic's row in the comic dimension.",
            "date_key": "The publication day's row in the date dimension.",
            "cost_euros": "Five euros for each letter of the title; null without a title.",
            "views": "Stand-in for the audience, 0 to 10000, drawn from the comic's number.",
            "reviews": "Stand-in for the rating, 1.0 to 10.0, drawn from the comic's number.",
        },
    ),
}
