['health_beauty', 'perfumery', 'fashion_cosmetics', 'fashion_bags_accessories',
 'diapers_and_hygiene']
