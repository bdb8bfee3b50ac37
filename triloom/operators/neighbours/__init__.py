"""Nearest-neighbour search as a Spark join, and classification by majority vote."""

from triloom.operators.neighbours.ranges import count_in_range
from triloom.operators.neighbours.rule import Rule
from triloom.operators.neighbours.searches import (
    search,
    search_few_points,
    search_few_queries,
    search_in_blocks,
    search_parsed,
)
from triloom.operators.neighbours.selection import select_nearest
from triloom.operators.neighbours.votes import majority_vote, tally_votes

__all__ = [
    "Rule",
    "count_in_range",
    "majority_vote",
    "search",
    "search_few_points",
    "search_few_queries",
    "search_in_blocks",
    "search_parsed",
    "select_nearest",
    "tally_votes",
]
