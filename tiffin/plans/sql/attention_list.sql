-- Distinct restaurants and delivery partners rated under 3.0.
SELECT restaurantid AS entity_id, restaurantname AS entity_name, 'Restaurant' AS entity_type, rating
FROM restaurants WHERE rating < 3.0
UNION
SELECT deliverypartnerid, name, 'DeliveryPartner', rating FROM delivery_partners WHERE rating < 3.0
