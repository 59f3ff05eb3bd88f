"""Label functions: age bands and genre names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels, youngest first.  Lower bounds are inclusive.
AGE_BANDS = ["Under 20", "20-25", "25-35", "35-45", "45+"]

# Display label of each genre flag column, in flag order.
GENRE_LABELS = {
    "unknown": "Unknown",
    "action": "Action",
    "adventure": "Adventure",
    "animation": "Animation",
    "childrens": "Children's",
    "comedy": "Comedy",
    "crime": "Crime",
    "documentary": "Documentary",
    "drama": "Drama",
    "fantasy": "Fantasy",
    "film_noir": "Film-Noir",
    "horror": "Horror",
    "musical": "Musical",
    "mystery": "Mystery",
    "romance": "Romance",
    "sci_fi": "Sci-Fi",
    "thriller": "Thriller",
    "war": "War",
    "western": "Western",
}


def age_group(age: Column | str) -> Column:
    """Age band of an age; null ages fall in 'Under 20'."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a >= 45, "45+")
            .when(a >= 35, "35-45")
            .when(a >= 25, "25-35")
            .when(a >= 20, "20-25")
            .otherwise("Under 20"))


def genre_label(flag: Column | str) -> Column:
    """Display label for a genre flag column name."""
    f = F.col(flag) if isinstance(flag, str) else flag
    mapping = F.create_map(*[F.lit(x) for kv in GENRE_LABELS.items() for x in kv])
    return mapping[f]
