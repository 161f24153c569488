"""Goods analytics: duplicate listings, co-purchases, next purchases and recommendations."""
