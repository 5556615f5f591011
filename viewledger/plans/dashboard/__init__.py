"""The dashboard's nine measures and the cards, charts and pages that display them."""
