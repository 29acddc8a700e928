SELECT i, channel AS chan_of_inte FROM channel_items
