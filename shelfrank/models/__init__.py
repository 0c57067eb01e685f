"""Recommender models. Each is fitted on DataFrames, stores its state as DataFrames, and scores all users in one job."""

from shelfrank.models.als import ObservedFactorModel
from shelfrank.models.base import Recommender
from shelfrank.models.content import ContentModel
from shelfrank.models.item_based import ItemBasedModel, PrunedItemModel
from shelfrank.models.popularity import PopularityModel
from shelfrank.models.svd import SvdModel
from shelfrank.models.towers import TowerSettings, TwoTowerModel

__all__ = [
    "ContentModel",
    "ItemBasedModel",
    "ObservedFactorModel",
    "PopularityModel",
    "PrunedItemModel",
    "Recommender",
    "SvdModel",
    "TowerSettings",
    "TwoTowerModel",
]
